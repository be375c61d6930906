"""Jobs that prepare text for training language models: scoring, filtering, de-duplication,
chat formatting and tokenization of whole document tables."""
