"""Jobs that prepare text for training language models: filters, duplicates, tokens, packing."""
