"""Exact token counts of full texts, without materializing the tokens."""

from functools import lru_cache
from pathlib import Path

import numpy as np
from pyspark.sql import DataFrame

from sigsift.llm.texts import flat_bytes, with_text_metrics
from sigsift.llm.transducer import CountingTransducer


@lru_cache(1)
def _get_transducer(model: bytes) -> CountingTransducer:
    """Return the worker's cached transducer, so that compiled transitions are reused across tasks."""
    return CountingTransducer(model)


def count_tokens(docs: DataFrame, model_path: str, text: str = "text") -> DataFrame:
    """Add ``n_bytes`` (UTF-8) and ``n_tokens``, the SentencePiece BPE token count excluding special tokens.

    The model file is read on the driver and shipped to the executors. Counting is one scan without a shuffle.

    A null or empty text has 0 bytes and 0 tokens, and long texts are never truncated. All rows are kept, including
    duplicates, and empty input gives empty output. Existing columns with the output names are replaced; all others
    pass through unchanged, including nulls. Raises ``ValueError`` if the model is not BPE with byte fallback.
    """
    model = Path(model_path).read_bytes()
    if not _get_transducer(model).agrees_with_library():
        raise ValueError(
            f"{model_path} is not a SentencePiece BPE model with byte fallback"
        )

    def count_bytes_and_tokens(texts):
        return np.diff(flat_bytes(texts)[1]), _get_transducer(model).count(
            texts.to_pylist()
        )

    return with_text_metrics(
        docs, text, count_bytes_and_tokens, "n_bytes long, n_tokens long"
    )
