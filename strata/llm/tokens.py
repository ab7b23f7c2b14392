"""Encoding texts with a vocabulary file of the ``tokenizers`` library, inside Spark tasks.

Made for vocabularies that drop white space: a text's ids are then its words'
ids one after another, so each word is encoded once per task process and
looked up from then on.
"""

from __future__ import annotations

import os
import zlib
from collections.abc import Iterable, Iterator
from functools import cache

import numpy as np
import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F

# Words remembered per process, and bytes in each, which bound its memory.  Frequent words come early and
# stay.  Text without spaces, as in Chinese, makes long "words" that hardly ever return.
REMEMBERED_WORDS = 600_000
LONGEST_REMEMBERED = 48
ID_BYTES = 4
PORTION_BYTES = 1_000_000
# New words are encoded many at a time, kept apart by a private-use character that texts do not hold.
WORDS_AT_ONCE = 500
DIVIDER = "\ue000"


def tokenizer_path(file_name: str, folder: str | None = None) -> str:
    """A vocabulary file in ``folder``, by default the one that TOKENIZER_DIR names."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], file_name)


class WordEncoder:
    """Texts to token ids, as little-endian 32-bit numbers in one byte string."""

    def __init__(self, path: str):
        # One thread per task: Spark already runs a task per core.
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        from tokenizers import Tokenizer

        self._tokenizer = Tokenizer.from_file(path)
        self._words: dict[bytes, bytes] = {}
        apart, together = (self._encode(t) for t in (["some", "words"], ["some \n words"]))
        if b"".join(apart) != together[0]:
            raise ValueError(f"{path}: white space matters to this vocabulary")
        (self._divider,) = self._encode([DIVIDER])

    def _encode(self, texts: list[str]) -> list[bytes]:
        encodings = self._tokenizer.encode_batch_fast(texts, add_special_tokens=False)
        return [np.array(e.ids, "<u4").tobytes() for e in encodings]

    def _encode_words(self, words: list[str]) -> list[bytes]:
        groups = [words[k : k + WORDS_AT_ONCE] for k in range(0, len(words), WORDS_AT_ONCE)]
        encoded = []
        for group, ids in zip(groups, self._encode([f" {DIVIDER} ".join(g) for g in groups])):
            parts = ids.split(self._divider)
            # A word that holds the divider itself shows up as a part too many.
            encoded += parts if len(parts) == len(group) else self._encode(group)
        return encoded

    def encode(self, texts: Iterable[bytes | None]) -> Iterator[bytes]:
        """The ids of each UTF-8 text; None is an empty text."""
        portion, size = [], 0
        for text in texts:
            portion.append((text or b"").split())
            size += len(text or b"")
            if size > PORTION_BYTES:
                yield from self._look_up(portion)
                portion, size = [], 0
        yield from self._look_up(portion)

    def _look_up(self, texts: list[list[bytes]]) -> list[bytes]:
        words = self._words
        unknown = [w for w in set().union(*texts) if w not in words]
        words |= zip(unknown, self._encode_words([w.decode("utf-8", "replace") for w in unknown]))
        encoded = [b"".join(map(words.__getitem__, text)) for text in texts]
        for word in unknown:
            if len(word) > LONGEST_REMEMBERED or len(words) > REMEMBERED_WORDS:
                del words[word]
        return encoded


@cache
def encoder(path: str) -> WordEncoder:
    """The process's encoder of a vocabulary file."""
    return WordEncoder(path)


def token_count(text: Column, path: str) -> Column:
    """Number of token ids (long) of a text column, 0 for NULL."""

    @F.pandas_udf("long")
    def counts(texts: pd.Series) -> pd.Series:
        return pd.Series([len(ids) // ID_BYTES for ids in encoder(path).encode(texts)], dtype="int64")

    return counts(text.cast("binary"))


PIECES = "array<struct<start:long,length:long,ids_crc32:long,doc_tokens:long>>"


def windows(text: Column, path: str, window: int, end_id: int) -> Column:
    """A document's ids, closed by ``end_id``, cut every ``window`` ids: where each piece starts, its
    length, the CRC-32 of its ids as little-endian 32-bit numbers, and the document's length."""
    end, step = end_id.to_bytes(ID_BYTES, "little"), window * ID_BYTES

    @F.pandas_udf(PIECES)
    def pieces(texts: pd.Series) -> pd.Series:
        cut = []
        for ids in encoder(path).encode(texts):
            whole = ids + end
            parts = [(at // ID_BYTES, whole[at : at + step]) for at in range(0, len(whole), step)]
            total = len(whole) // ID_BYTES
            cut.append([(start, len(part) // ID_BYTES, zlib.crc32(part), total) for start, part in parts])
        return pd.Series(cut, dtype=object)

    return pieces(text.cast("binary"))
