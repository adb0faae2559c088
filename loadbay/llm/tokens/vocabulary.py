"""Broadcast a tokenizer file to the executors."""

from __future__ import annotations

import json
import os
from pathlib import Path

from pyspark import Broadcast
from pyspark.sql import SparkSession
from tokenizers.pre_tokenizers import ByteLevel

DEFAULT_TOKENIZER = "byte_bpe_50k.json"


def broadcast_tokenizer(spark: SparkSession, path: str | None = None) -> Broadcast[str]:
    """Broadcast the JSON of a ``tokenizers`` file, so the file only has to exist on the driver.

    The path defaults to ``byte_bpe_50k.json`` in ``TOKENIZER_DIR``. Truncation and padding are
    disabled. Anything other than plain byte-level BPE is rejected, since both the counter and the
    encoder rely on its pre-tokenization boundaries.
    """
    path = path or os.path.join(os.environ["TOKENIZER_DIR"], DEFAULT_TOKENIZER)
    config = json.loads(Path(path).read_text(encoding="utf-8"))
    if not _is_plain_byte_bpe(config):
        raise ValueError(
            f"{path} is not a byte-level BPE tokenizer with the standard split"
        )
    broadcast_config = config | {"truncation": None, "padding": None}
    return spark.sparkContext.broadcast(json.dumps(broadcast_config))


def _is_plain_byte_bpe(config: dict) -> bool:
    model = config["model"]
    pre_tokenizer = config["pre_tokenizer"] or {}
    unsupported = (
        "dropout",
        "continuing_subword_prefix",
        "end_of_word_suffix",
        "ignore_merges",
    )
    return (
        model.get("type") == "BPE"
        and not any(model.get(option) for option in unsupported)
        and model["vocab"].keys() >= set(ByteLevel.alphabet())
        and config["normalizer"] is None
        and pre_tokenizer.get("type") == "ByteLevel"
        and pre_tokenizer.get("use_regex", True)
        and not pre_tokenizer.get("add_prefix_space")
        and not any(
            token["single_word"]
            or token["lstrip"]
            or token["rstrip"]
            or " " in token["content"]
            for token in config["added_tokens"]
        )
    )
