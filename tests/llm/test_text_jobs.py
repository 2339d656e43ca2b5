"""Text jobs on small rows made up here, compared with plain computations."""


import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

import corpus_pipeline
from shopharvest.llm import codesearch, decontamination, idcoding, language, languagemodel, maintext, packing
from shopharvest.llm import quality, shinglejoin, tables, tokens, toxicity
from shopharvest.session import scratch_path

WORDS = "river stone paper cloud lamp green seven window market table north bread light story garden".split()
# A clashing column and an extra one, null and blank texts, a very long one, repeated rows.
COLUMNS = "doc_id long, text string, lang string, source string, n_chars long, score string, ids string"


def prose(seed, n):
    return " ".join(np.random.default_rng(seed).choice(WORDS, n)) if n else ""


@pytest.fixture(scope="module")
def texts():
    odd = [None, "", " \n\t ", "one", "Two words", "a  b c <|endoftext|>", "né́e İ ΑΣ.", prose(1, 30_000)]
    return odd + [prose(k, 40 + k) for k in range(20)] + [prose(3, 43)] * 3


@pytest.fixture(scope="module")
def docs(spark, texts):
    rows = [(k, t, "en" if k % 2 else None, "s", 0, "x", "y") for k, t in enumerate(texts)]
    return spark.createDataFrame(rows, COLUMNS)


def library_ids(name, texts, end):
    tokenizer = Tokenizer.from_file(tables.tokenizer_path(name))
    tokenizer.encode_special_tokens = True
    return [tokenizer.encode(t or "", add_special_tokens=False).ids + [end] for t in texts]


@pytest.mark.parametrize("name", ["byte_bpe_50k.json", "word_bpe_49k.json"])
def test_words_encoded_once_give_the_ids_of_whole_texts(texts, name):
    more = ["it's  'x", "\na\n", "x\r\ny", "a　b", "1 2,3. !!?", "́a ́b", ". , .", "don't. stop"]
    given = [t or "" for t in texts] + more
    ids, counts = tokens.WordTokenizer(tables.tokenizer_path(name)).encode(pa.array(given, pa.large_string()))
    assert [x.tolist() for x in np.split(ids, np.cumsum(counts)[:-1])] == [x[:-1] for x in library_ids(name, given, 0)]


def test_many_words_are_remembered_between_batches():
    encoder = tokens.WordTokenizer(tables.tokenizer_path("byte_bpe_50k.json"))
    letters = np.array(list("abcdeéghijklmnop"))
    words = ["".join(letters[[k >> shift & 15 for shift in (0, 4, 8, 12, 16)]]) for k in range(210_000)]
    texts = pa.array([" ".join(words), " ".join(reversed(words))], pa.large_string())
    first = [encoder.encode(texts[k : k + 1])[0].tolist() for k in range(2)]
    assert first[0] == encoder.tokenizer.encode(texts[0].as_py(), add_special_tokens=False).ids
    encoder.tokenizer = encoder.merges = None  # all words are known by now
    assert [encoder.encode(texts[k : k + 1])[0].tolist() for k in range(2)] == first


@pytest.mark.parametrize("name", ["byte_bpe_50k.json", "word_bpe_49k.json"])
def test_words_that_come_again_are_kept_when_a_bounded_table_is_full(name):
    encoder = tokens.WordTokenizer(tables.tokenizer_path(name), most_words=200)
    common = "the cat sat on a mat"
    for k in range(40):
        text = f"{common} " + " ".join(f"w{k}x{n}" for n in range(50))
        ids = encoder.encode(pa.array([text], pa.large_string()))[0].tolist()
        assert ids == encoder.tokenizer.encode(text, add_special_tokens=False).ids
        assert len(encoder.words) <= 200 + 56
    encoder._forget()
    assert len(encoder.words) == 6


def test_packing_places_every_id_once(docs, texts):
    path = tables.tokenizer_path("word_bpe_49k.json")
    rows = packing.pack_documents(docs, path, end_id=1, capacity=256, smallest_cut=16).collect()
    found = {k: {} for k in range(len(texts))}
    fill = {}
    for r in rows:
        found[r["doc_id"]][r["start"]] = np.frombuffer(r["ids"], "<u4").tolist()
        fill.setdefault(r["sequence_id"], []).append((r["offset"], r["length"]))
    whole = [[i for start in sorted(x) for i in x[start]] for x in found.values()]
    assert whole == library_ids("word_bpe_49k.json", texts, 1)
    for pieces in fill.values():
        ends = 0
        for offset, length in sorted(pieces):
            assert offset == ends
            ends += length
        assert ends <= 256


def test_token_files_round_trip(spark, docs, texts):
    path = scratch_path(spark, "test-files")
    idcoding.write_token_files(docs, path, tables.tokenizer_path("byte_bpe_50k.json"), end_id=2)
    rows = idcoding.read_token_files(spark, path).orderBy("doc_id").collect()
    expected = library_ids("byte_bpe_50k.json", texts, 2)
    assert [np.frombuffer(r["ids"], "<u4").tolist() for r in rows] == expected
    assert [r["start"] for r in rows] == np.concatenate([[0], np.cumsum([len(x) for x in expected])[:-1]]).tolist()


@pytest.mark.parametrize("n", [0, 1, 63, 64, 5000])
def test_blocks_round_trip_and_show_damage(n):
    ids = np.random.default_rng(n).integers(0, 300, n).astype(np.uint32)
    block = idcoding.encode_block(ids, 300)
    assert (idcoding.decode_block(block) == ids).all()
    if n > 1000:
        # Corrupted on purpose.
        damaged = block[:-3000] + bytes([block[-3000] ^ 255]) + block[-2999:]
        with pytest.raises(ValueError):
            idcoding.decode_block(damaged)


def test_similar_documents_match_all_pairs(spark):
    base = prose(5, 300).split()
    texts = [None, "", "a", "A", "a b"] + [" ".join(base[:k] + ["new"] + base[k:]) for k in range(0, 300, 20)]
    texts += [" ".join(base[:k]) for k in range(240, 300, 5)] + [prose(k, 50) for k in range(6)]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    got = {r["doc_id"]: (r["n_shingles"], r["component_id"]) for r in shinglejoin.similar_classes(docs).collect()}
    sets = []
    for text in texts:
        words = (text or "").lower().split()
        sets.append({tuple(words[i : i + 3]) for i in range(max(len(words) - 2, min(1, len(words))))})
    least = list(range(len(texts)))
    for _ in texts:
        for i, a in enumerate(sets):
            for j, b in enumerate(sets):
                if a and b and 100 * len(a & b) >= 90 * len(a | b):
                    least[i] = least[j] = min(least[i], least[j])
    assert got == {k: (len(s), least[k]) for k, s in enumerate(sets)}


def test_one_row_stays_of_each_group_whatever_its_ids(spark):
    a, b, c = (prose(k, 60) for k in range(3))
    rows = [(None, a), (None, b), (7, b), (5, b), (3, c), (3, c), (None, None), (None, "")]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    kept = [tuple(r) for r in corpus_pipeline.drop_near_duplicates(spark, docs, "").collect()]
    assert sorted(kept, key=repr) == sorted([(None, a), (5, b), (3, c), (None, None), (None, "")], key=repr)


def test_overlaps_tolerate_changed_words(spark):
    passage = [f"word{k}" for k in range(30)]
    changed = [w if k % 9 else "other" for k, w in enumerate(passage)]
    texts = [None, "", "plain text", "x " + ", ".join(changed).upper() + " y", " ".join(passage[:9]), " ".join(passage)]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    items = spark.createDataFrame([(7, " ".join(passage)), (8, None), (9, "")], "item_id long, text string")
    found = decontamination.find_overlaps(docs, items, block_words=1).select("doc_id", F.inline("overlaps"))
    assert {(r["doc_id"], r["item_id"]) for r in found.collect()} == {(3, 7), (5, 7)}


def test_every_copy_of_a_passage_is_found(spark):
    rng = np.random.default_rng(8)
    items = [[f"q{i}w{k}" for k in range(n)] for i, n in enumerate((20, 60, 13, 6))]
    docs, planted = [], {}
    for doc in range(60):
        words, places = [f"d{k}" for k in range(int(rng.integers(0, 9)))], []
        for item in rng.integers(0, len(items), int(rng.integers(0, 5))).tolist():
            places.append((item, len(words), len(items[item])))
            words += [*items[item], *(f"x{k}" for k in range(30))]
        docs.append((doc, " ".join(words), "clash"))
        planted[doc] = sorted(places)
    benchmark = spark.createDataFrame([(k, " ".join(words)) for k, words in enumerate(items)], "item_id long, text string")
    frame = spark.createDataFrame([*docs, docs[0]], "doc_id long, text string, overlaps string")
    for row in decontamination.find_overlaps(frame, benchmark).collect():
        # A stretch may take in a few unequal words at its ends.
        found = sorted((o["item_id"], o["first_word"], o["n_equal"]) for o in row["overlaps"])
        assert found == planted[row["doc_id"]]
    assert decontamination.find_overlaps(frame, benchmark.where("false")).where("size(overlaps) > 0").count() == 0
    assert decontamination.find_overlaps(frame.where("false"), benchmark).count() == 0


def test_nearest_codes_match_brute_force(spark):
    rng = np.random.default_rng(0)
    vectors = [(k, rng.normal(size=24).tolist()) for k in range(150)] + [(200 + k, [1.0] * 24) for k in range(15)]
    frame = spark.createDataFrame([*vectors, (999, None)], "vec_id long, embedding array<double>")
    codes = codesearch.sign_codes(frame)
    rows = codesearch.nearest_codes(codes, codes.where("vec_id % 10 = 0"), k=4, index_block=50, query_block=5).collect()
    bits = {k: np.array(v) > 0 for k, v in vectors}
    got = {}
    for r in sorted(rows, key=lambda r: r["rank"]):
        got.setdefault(r["query_id"], []).append((r["distance"], r["neighbour_id"]))
    for query in (k for k in bits if k % 10 == 0):
        near = sorted((int((bits[query] != b).sum()), k) for k, b in bits.items() if k != query)
        assert got[query] == near[:4]


def test_repeated_rows_and_keys_take_no_places_of_neighbours(spark):
    near = [(1, b"\x00")] * 4 + [(1, b"\x01"), (1, b"\x03"), (2, b"\x00"), (2, b"\x00"), (3, b"\x01"), (4, b"\x07"), (5, b"\xff")]
    codes = spark.createDataFrame(near, "vec_id long, code binary")
    rows = codesearch.nearest_codes(codes, codes.where("vec_id = 1"), k=3).collect()
    got = sorted((r["rank"], r["neighbour_id"], r["distance"]) for r in rows)
    # One list for each code of the query.
    assert got == sorted([(1, 2, 0), (2, 3, 1), (3, 4, 3), (1, 3, 0), (2, 2, 1), (3, 4, 2), (1, 3, 1), (2, 4, 1), (3, 2, 2)])
    assert codesearch.nearest_codes(codes.where("false"), codes).count() == codesearch.nearest_codes(codes, codes.where("false")).count() == 0


def test_main_text_leaves_out_what_serves_the_page(spark):
    page = (
        "<html><head><title>T</title></head><body><header>top</header><nav><a>Home</a></nav><div class='cookie-notice'>ok?</div>"
        "<article><h1>A &amp; b</h1><p>One<br>two <b>th</b>ree<p>Four<script>x<y</script><form>go</form>"
        "<section id=comments><p>nice</p></section></article><footer>end</footer>"
    )
    rows = [(1, "http://a.org/x", page, "clash"), (2, None, None, None), (3, "", "", ""), (4, "//b.org", "<i>" * 3000 + "deep", "")]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string, text string")
    got = {r["page_id"]: r["text"] for r in maintext.extract_main_text(pages).collect()}
    assert got == {1: "A & b One two three Four", 2: "", 3: "", 4: "deep"}


def test_repeated_blocks_of_a_site_are_removed(spark):
    rows = [(k, "http://a.org/", f"<div class=x>same words</div><div class=y>own text {k}</div>") for k in range(12)]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string")
    assert {r["text"] for r in maintext.extract_main_text(pages).collect()} == {f"own text {k}" for k in range(12)}


def test_varied_blocks_and_repeated_article_text_stay_on_large_sites(spark):
    def html(k):
        if k % 2:
            return f"<div class=x>section {k % 5}</div><div class=y>own text {k}</div><div class=z>same words</div>"
        return f"<article><h2>same title</h2><p>own text {k}</p><div class=z>same words</div></article>"

    pages = spark.range(1000).rdd.map(lambda r: (r[0], "http://a.org/", html(r[0]))).toDF("page_id long, url string, html string")
    got = {r["page_id"]: r["text"] for r in maintext.extract_main_text(pages).collect()}
    assert got == {k: f"section {k % 5} own text {k}" if k % 2 else f"same title own text {k}" for k in range(1000)}


@pytest.mark.parametrize("size", [100, 10_000])
def test_a_menu_without_a_telling_name_goes_whatever_the_size_of_the_site(spark, size):
    head = "<div class=q1><div>Home</div><div>Shop</div><div>About us</div></div>"
    html = F.concat(F.lit(head), F.lit("<div class=q2>own text "), F.col("page_id"), F.lit("</div><div class=q3>part "), F.col("page_id") % 3, F.lit("</div>"))
    pages = spark.range(size).toDF("page_id").select("page_id", F.lit("http://a.org/").alias("url"), html.alias("html"))
    got = {r["page_id"]: r["text"] for r in maintext.extract_main_text(pages).collect()}
    assert got == {k: f"own text {k} part {k % 3}" for k in range(size)}


def test_importance_is_the_entropy_of_content_and_presentation_in_bits(spark):
    # Made-up pages: one node with two contents in equal shares and one or two blocks, one with the same content always.
    rows = [("s", f"<div class=a>{k % 2}</div>{'<div class=a>x</div>' * (k % 4 > 1)}<div class=b>y</div>") for k in range(400)]
    found = maintext.node_importance(spark.createDataFrame(rows, "site string, html string")).collect()
    share = 400 / 402
    assert sorted(r["bits"] for r in found) == pytest.approx([(1 - share) * 4, share * (2 + 1) + (1 - share) * 4])


def page_text(html):
    return " ".join(text for _, useful, _, text in maintext.page_blocks(html) if useful)


@pytest.mark.parametrize("icon", ["<svg class='i'/>", "<svg/>", "<math />", "<SVG><path d='M0'/><text>x</text></SVG>", "<svg class=i>"])
def test_text_after_an_icon_stays(icon):
    assert page_text(f"<p>{icon}one</p><article>{icon}<p>two</p>{icon}<p>three</p></article>") == "two three"


@pytest.mark.parametrize(
    "html",
    [
        "<div class='site has-sidebar'><div class=sidebar>x</div><article><p>two</p><div class=share>x</div></article></div>",
        "<main><div class='post comments-open'><article>two</article></div><div class=comments><article class=comment>x</article></div></main>",
        "<form id=page><main>two</main></form><div class=related><article>x</article></div>",
        "<div class='no-sidebar'><h1>two</h1><ul class=menu><li>x</ul></div><div class=ads>x</div>",
        "<article>two</article><div class=related><article>x</article></div>",
    ],
)
def test_service_words_on_wrappers_do_not_remove_the_article(html):
    assert page_text(html) == "two"


def test_every_post_of_a_list_stays():
    assert page_text("<div class='post comments-open'><article>a</article></div>" * 3) == "a a a"


def test_text_probabilities_count_all_training_texts(spark, docs, texts):
    rows = languagemodel.score_texts(docs, F.col("doc_id") % 3 != 0).orderBy("doc_id").collect()
    words = [[w for w in (t or "").replace("\n", " ").replace("\t", " ").lower().split(" ") if w] for t in texts]
    assert [r["n_tokens"] for r in rows] == [len(w) + 1 for w in words]
    assert {r["train_tokens"] for r in rows} == {sum(len(w) + 1 for k, w in enumerate(words) if k % 3)}
    assert all(r["score"] < 0 for r in rows)
    empty = docs.where("false")
    assert languagemodel.score_texts(empty, F.lit(True)).count() == 0


def test_classifiers_learn_what_tells_labels_apart(spark):
    # Made-up insults and labels.
    rows, labels = [], []
    for k in range(600):
        bad, low = k % 5 == 0, k % 7 == 0
        text = prose(k, 60) + (" you grumbling nitwit" if bad else "")
        rows.append((k, text.upper() + "!!" * 40 if low else text))
        labels.append((k, 0 if low else 1, int(bad)))
    docs = spark.createDataFrame([*rows, (1000, None), (1001, "")], "doc_id long, text string")
    known = spark.createDataFrame(labels, "doc_id long, quality int, toxic int")
    learn = F.col("doc_id") % 2 == 0
    toxic = toxicity.score_toxicity(docs, toxicity.fit_toxicity(docs, known, learn)).collect()
    good = quality.score_quality(docs, quality.fit_quality(docs, known, learn)).collect()
    assert len(toxic) == len(good) == 602
    assert all((r["score"] >= 0.3) == (r["doc_id"] % 5 == 0) for r in toxic if r["doc_id"] < 600)
    assert np.mean([(r["score"] >= 0.5) == (r["doc_id"] % 7 > 0) for r in good if r["doc_id"] < 600]) > 0.97
    none = known.where("false")
    assert toxicity.score_toxicity(docs, toxicity.fit_toxicity(docs, none, learn)).count() == 602
    assert quality.score_quality(docs, quality.fit_quality(docs, none, learn)).count() == 602


def test_languages_are_told_apart(spark):
    german = "der die das und nicht ein strasse haus baum wasser schnell".split()
    rows = [(k, " ".join(np.random.default_rng(k).choice(german if k % 2 else WORDS, 20)), "de" if k % 2 else "en") for k in range(200)]
    docs = spark.createDataFrame([*rows, (900, None, "de"), (901, "12 !?", "en"), (902, "haus", None)], "doc_id long, text string, lang string")
    model = language.fit_language(docs, F.col("doc_id") % 3 != 1)
    got = {r["doc_id"]: r["lang_pred"] for r in language.predict_language(docs, model).collect()}
    assert all(got[k] == lang for k, _, lang in rows) and got[900] == got[901] == "und" and got[902] == "de"


def test_empty_tables_give_no_rows(spark, docs):
    empty = docs.where("false")
    path = tables.tokenizer_path("word_bpe_49k.json")
    assert packing.pack_documents(empty, path, 1).count() == 0
    assert shinglejoin.similar_classes(empty).count() == 0
    assert language.predict_language(empty, language.fit_language(empty, F.lit(True))).count() == 0
    folder = scratch_path(spark, "empty-files")
    idcoding.write_token_files(empty, folder, path, 1)
    assert idcoding.read_token_files(spark, folder).count() == 0
