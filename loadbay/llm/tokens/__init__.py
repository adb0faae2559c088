"""Token counting and bit-packed token ID storage for byte-level BPE tokenizers."""
