"""Token counts with a whole-token shortcut.

Most pieces that a tokenizer's split yields are themselves in its vocabulary.
Before a job runs, every vocabulary string is encoded once on its own; those
that come back as a single token are proven to count as one wherever they occur
as a piece.  Tasks count these with a table lookup and run the merge loop only for
the remaining pieces.
"""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marquee.llm import texts, tokenizer

REMEMBERED = 300_000  # merged pieces whose counts a worker keeps at once; forgetting them costs time only


def whole_tokens(enc: tokenizer.Encoder) -> tuple[list[str], bool]:
    """Vocabulary strings that the library encodes alone as one token, and whether all whole pieces do.

    Strings that the split cuts never occur as a piece and don't count.
    """
    import regex

    split = regex.compile(tokenizer.SPLIT)
    pieces = []
    for piece, token in enc.ranks.items():
        try:
            text = piece.decode("utf-8")
        except UnicodeDecodeError:
            continue  # part of a character: never a piece of its own
        if split.findall(text) == [text]:
            pieces.append((text, token))
    alone = enc.library.encode_batch([text for text, _ in pieces], add_special_tokens=False)
    proven = [text for (text, token), found in zip(pieces, alone) if found.ids == [token]]
    return proven, len(proven) == len(pieces)


class PieceCounts(dict):
    """Token count of each piece: whole tokens are given, others are merged when first met.

    The fast merge loop takes any piece in the vocabulary for one token, so it serves only if all are proven to be.
    """

    def __init__(self, single: list[str], fast: bool, enc: tokenizer.Encoder):
        super().__init__(dict.fromkeys(single, 1))
        self.single, self.fast, self.enc = single, fast, enc

    def __missing__(self, piece: str) -> int:
        if self.fast and len(piece) <= tokenizer.LONG:
            n = len(self.enc.fast.encode_ordinary(piece))
        else:
            n = len(self.enc.library.encode(piece, add_special_tokens=False).ids)
        if len(piece) <= 64:
            self[piece] = n
        return n

    def forget(self) -> None:
        if len(self) > len(self.single) + REMEMBERED:
            self.clear()
            self.update(dict.fromkeys(self.single, 1))


def count_tokens(docs: DataFrame, tokenizer_path: str, limit: int = 1024) -> DataFrame:
    """``doc_id``, ``n_bytes`` (UTF-8), ``n_tokens`` and ``over_limit`` of each row of ``docs``.

    Counts equal the length of the library's encoding without begin, end or
    padding tokens; a special token's string inside a text counts as that one token.
    Null and empty texts count 0.  Files other than plain byte-level BPE have no
    shortcut and are encoded in full.
    """
    content = tokenizer.load(tokenizer_path)
    enc = tokenizer.encoder(content)
    shared = docs.sparkSession.sparkContext.broadcast((content, whole_tokens(enc) if enc.fast else None))

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        import regex

        content, whole = shared.value
        enc = tokenizer.encoder(content)
        split = regex.compile(tokenizer.SPLIT).findall
        special = regex.compile("|".join(map(regex.escape, sorted(enc.specials, key=len, reverse=True))) or r"(?!)")
        counts = PieceCounts(*whole, enc) if whole is not None else None

        def of(text: str) -> int:
            if counts is None:
                return len(enc.encode(text))
            parts = special.split(text)
            return len(parts) - 1 + sum(sum(map(counts.__getitem__, split(part))) for part in parts)

        for batch in batches:
            tokens = []
            for text in batch.column(1):
                tokens.append(of(text.as_py()))
                if counts is not None:
                    counts.forget()
            yield pa.RecordBatch.from_arrays([batch.column(0), batch.column(2), pa.array(tokens, pa.int64())],
                                             ["doc_id", "n_bytes", "n_tokens"])

    rows = texts.id_and_text(docs).withColumn("n_bytes", F.octet_length("text").cast("bigint"))
    return rows.mapInArrow(count, "doc_id bigint, n_bytes bigint, n_tokens bigint").withColumn(
        "over_limit", F.col("n_tokens") > limit)


def token_counts_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Token counts of the whole document table under the byte-level vocabulary of 50k ids."""
    return count_tokens(texts.documents(spark, base_dir), tokenizer.tokenizer_file("byte_bpe_50k.json"))
