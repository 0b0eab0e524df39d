"""Token encoding, decoding and counting with pretrained tokenizer vocabularies."""
