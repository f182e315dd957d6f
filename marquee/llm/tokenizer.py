"""Encoding texts with a public tokenizer file inside Spark tasks.

The file is read once where the job is planned and travels to the executors with
the task, a few MB at most, so executors need no copy of it.
"""

from __future__ import annotations

import json
import os
import re
import struct
from functools import lru_cache

# The split of byte-level BPE files of this kind: contractions, letters, digits,
# other signs and white space, each with at most one space before it.
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
LONG = 500_000  # characters beyond which the reference library encodes a text, as its split needs no stack


def tokenizer_file(name: str, folder: str | None = None) -> str:
    """Path of tokenizer ``name`` in ``folder``, by default the one that TOKENIZER_DIR names."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


def load(path: str) -> str:
    """The content of a ``tokenizers`` JSON file."""
    with open(path, encoding="utf-8") as file:
        return file.read()


def _byte_letters() -> dict[str, int]:
    """The letter that stands for each byte in byte-level vocabularies: printable bytes are
    themselves, the others take the code points from 256 on, in ascending order."""
    shown = {*range(33, 127), *range(161, 173), *range(174, 256)}
    hidden = [b for b in range(256) if b not in shown]
    return {chr(b): b for b in shown} | {chr(256 + i): b for i, b in enumerate(hidden)}


def byte_level_ranks(spec: dict) -> dict[bytes, int] | None:
    """Vocabulary as bytes to id if the file is a plain byte-level BPE whose ids follow its merge order."""
    model, pre = spec["model"], spec.get("pre_tokenizer") or {}
    plain = (model.get("type") == "BPE" and pre.get("type") == "ByteLevel" and pre.get("use_regex", True)
             and not pre.get("add_prefix_space") and not spec.get("normalizer") and not model.get("ignore_merges"))
    if not plain:
        return None
    vocab = model["vocab"]
    merged = [vocab["".join(m) if isinstance(m, list) else m.replace(" ", "", 1)] for m in model["merges"]]
    if merged != sorted(merged):
        return None
    letters, added = _byte_letters(), {t["content"] for t in spec.get("added_tokens", [])}
    return {bytes(letters[c] for c in piece): i for piece, i in vocab.items() if piece not in added}


class Encoder:
    """Encodes texts as the ``tokenizers`` library does for the same file, without begin or end tokens.

    Plain byte-level BPE files run through ``tiktoken``'s merge loop, about four
    times faster for the same ids; all other files and very long texts run through
    ``tokenizers`` itself.
    """

    def __init__(self, content: str):
        from tokenizers import Tokenizer

        spec = json.loads(content)
        self.library = Tokenizer.from_str(content)
        self.library.no_truncation()
        self.library.no_padding()
        self.specials = {t["content"]: t["id"] for t in spec.get("added_tokens", [])}
        plain_specials = not any(t.get("lstrip") or t.get("rstrip") or t.get("single_word")
                                 for t in spec.get("added_tokens", []))
        self.ranks = byte_level_ranks(spec) if plain_specials else None
        self.fast = None
        if self.ranks:
            import tiktoken

            self.fast = tiktoken.Encoding("file", pat_str=SPLIT, mergeable_ranks=self.ranks,
                                          special_tokens=self.specials)

    def encode(self, text: str) -> list[int]:
        if self.fast is None or len(text) > LONG:
            return self.library.encode(text, add_special_tokens=False).ids
        return self.fast.encode(text, allowed_special="all")


@lru_cache(maxsize=2)
def encoder(content: str) -> Encoder:
    """The encoder of a file's content, built once per Python worker."""
    return Encoder(content)


# How lower-casing word files split a text, and the same for texts of Latin-1 signs without special tokens.
WORDS = r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"
LATIN_WORDS = re.compile(r"'s|'t|'re|'ve|'m|'ll|'d|[a-zß-öø-ÿ]+|[0-9]|[^\sa-zß-öø-ÿ0-9]+")
BEYOND_LATIN = re.compile(r"[^\t-\r -~À-ÖØ-öø-ÿ]|<\|")
REMEMBERED = 500_000  # words whose ids a worker keeps at once; forgetting them costs time only


class WordEncoder:
    """Encodes texts to bytes of little-endian unsigned 32-bit ids, remembering the ids of each word.

    The ids are those of the ``tokenizers`` library without begin, end or padding tokens.  Files that
    lower-case, drop white space and split as ``WORDS`` does take the remembered words; texts with signs
    beyond Latin-1 are then encoded by the library between blanks.  All other files take the library for whole texts.
    """

    def __init__(self, content: str):
        from tokenizers import Tokenizer

        spec = json.loads(content)
        self.library = Tokenizer.from_str(content)
        self.library.no_truncation()
        self.library.no_padding()
        steps = [s["type"] for s in (spec.get("normalizer") or {}).get("normalizers", [])]
        cut = [s.get("pattern", {}).get("Regex") for s in (spec.get("pre_tokenizer") or {}).get("pretokenizers", [])]
        specials = [t["content"] for t in spec.get("added_tokens", [])]
        self.by_word = (steps == ["NFC", "Replace", "Lowercase"] and cut == [WORDS, None] and spec["model"]["type"] == "BPE"
                        and all(s.startswith("<|") and not re.search(r"\s", s) for s in specials))
        self.letters = {b: c for c, b in _byte_letters().items()}
        self.words: dict[str, bytes] = {}
        self.parts: dict[str, bytes] = {}

    @staticmethod
    def _packed(ids: list[int]) -> bytes:
        return struct.pack(f"<{len(ids)}I", *ids)

    def _whole(self, text: str) -> bytes:
        return self._packed(self.library.encode(text, add_special_tokens=False).ids)

    def _word(self, word: str) -> bytes:
        return self._packed([t.id for t in self.library.model.tokenize("".join([self.letters[b] for b in word.encode()]))])

    def _joined(self, known: dict[str, bytes], pieces: list[str], encode) -> bytes:
        if len(known) > REMEMBERED:
            known.clear()
        for new in set(pieces).difference(known):
            known[new] = encode(new)
        return b"".join(map(known.__getitem__, pieces))

    def encode(self, text: str) -> bytes:
        if not self.by_word:
            return self._whole(text)
        if BEYOND_LATIN.search(text):
            return self._joined(self.parts, text.replace("\n", " ").split(" "), self._whole)
        return self._joined(self.words, LATIN_WORDS.findall(text.lower()), self._word)


@lru_cache(maxsize=2)
def word_encoder(content: str) -> WordEncoder:
    """The word encoder of a file's content, built once per Python worker."""
    return WordEncoder(content)
