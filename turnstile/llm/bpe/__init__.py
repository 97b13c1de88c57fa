"""Byte-pair encoding (BPE) and decoding with a pretrained vocabulary. The entry point is ``tokenize``."""
