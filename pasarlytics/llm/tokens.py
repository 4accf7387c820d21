"""Encode whole texts with a public tokenizer inside Spark tasks.

A definition file of the ``tokenizers`` library is read once and broadcast as
text (a few MB, whatever the corpus). Most words of a corpus repeat, so a task
encodes each distinct space-separated word once and joins the stored ids. That
gives the ids of the whole text only if the tokenizer never looks across a
space; :class:`TextEncoder` decides this from the definition and encodes any
other text, or any other tokenizer, whole.
"""

from __future__ import annotations

import json
import os
from collections.abc import Iterable
from functools import lru_cache
from itertools import repeat

import numpy as np
from pyspark import Broadcast
from pyspark.sql import SparkSession

ID_BYTES = 4
#: Words that a worker process keeps ids of, at some 200 bytes each.
KNOWN_WORDS = 1_000_000
COMMON_TOKENS = 2
WORDS_A_CALL = 500  # the tokenizer slows down on longer texts
HOLE = b"?"  # no ids have this length
MARK = "\x01"


def tokenizer_file(name: str, folder: str | None = None) -> str:
    """Path of a definition file; the folder defaults to ``TOKENIZER_DIR``."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


def broadcast_definition(spark: SparkSession, path: str) -> Broadcast:
    with open(path, encoding="utf-8") as file:
        return spark.sparkContext.broadcast(file.read())


@lru_cache(maxsize=2)
def encoder(definition: str, known_words: int = KNOWN_WORDS) -> TextEncoder:
    """One encoder per worker process and definition, so stored words outlive a task."""
    return TextEncoder(definition, known_words)


class TextEncoder:
    """Texts to ids, as little-endian unsigned 32-bit integers in bytes."""

    def __init__(self, definition: str, known_words: int = KNOWN_WORDS):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark has one task for each core
        from tokenizers import Tokenizer, decoders

        self.tokenizer = Tokenizer.from_str(definition)
        #: A text with such a name is encoded whole, for the name is one token wherever it stands.
        self.names = [token.content for token in self.tokenizer.get_added_tokens_decoder().values()]
        self.known_words = known_words
        self.words: dict[str, bytes] = {"": b""}
        self.kind = _kind(json.loads(definition))
        vocabulary = self.tokenizer.get_vocab()
        self.opens_word = np.zeros(max(vocabulary.values()) + 1, dtype=bool)
        self.opens_word[[i for token, i in vocabulary.items() if token.startswith("Ġ")]] = True
        self.joints = _joints(decoders.ByteLevel().decode([token]) for token in vocabulary if "Ġ" in token[1:])
        self.mark_ids = self._whole(MARK)
        if self.kind == "dropped" and len(self.mark_ids) != ID_BYTES:
            self.kind = "whole"

    @property
    def vocabulary_size(self) -> int:
        return len(self.opens_word)

    def encode(self, texts: list[str | None]) -> list[bytes]:
        """The ids of each text; null counts as empty."""
        texts = [text or "" for text in texts]
        if self.kind == "whole":
            return [self._whole(text) for text in texts]
        if len(self.words) > self.known_words:
            self._forget()
        out: list[bytes | list[bytes]] = []
        holes = []
        for text in texts:
            if self._needs_whole(text):
                out.append(self._whole(text))
                continue
            words = text.split(" ")
            head = b""
            if self.kind == "spaced":
                head, words[0] = self._whole(words[0]), ""
            ids = list(map(self.words.get, words, repeat(HOLE)))
            ids[0] = head or ids[0]
            at = -1
            for _ in range(ids.count(HOLE)):
                at = ids.index(HOLE, at + 1)
                holes.append((ids, at, words[at]))
            out.append(ids)
        new = list({word for _, _, word in holes})
        for start in range(0, len(new), WORDS_A_CALL):
            self._learn(new[start:start + WORDS_A_CALL])
        for ids, at, word in holes:
            ids[at] = self.words[word]
        return [ids if isinstance(ids, bytes) else b"".join(ids) for ids in out]

    def _forget(self) -> None:
        """Keep words of few tokens, for those are the common ones."""
        self.words = {word: ids for word, ids in self.words.items() if len(ids) <= COMMON_TOKENS * ID_BYTES}
        if len(self.words) > self.known_words // 2:
            self.words = {"": b""}

    def _whole(self, text: str) -> bytes:
        ids = self.tokenizer.encode_batch_fast([text], add_special_tokens=False)[0].ids
        return np.array(ids, dtype="<u4").tobytes()

    def _needs_whole(self, text: str) -> bool:
        if any(name in text for name in self.names):
            return True
        if self.kind == "spaced":
            return text.endswith(" ") or any(joint in text for joint in self.joints)
        return MARK in text

    def _learn(self, words: list[str]) -> None:
        """Encode new words in one call and cut the ids where a word begins."""
        if self.kind == "spaced":
            raw = self._whole(" " + " ".join(words))
            ids = np.frombuffer(raw, dtype="<u4")
            starts = np.flatnonzero(self.opens_word[ids])
            ends = np.append(starts[1:], len(ids))
        else:
            raw = self._whole(f" {MARK} ".join(words))
            ids = np.frombuffer(raw, dtype="<u4")
            marks = np.flatnonzero(ids == np.frombuffer(self.mark_ids, dtype="<u4")[0])
            starts = np.append(0, marks + 1)
            ends = np.append(marks, len(ids))
        if len(starts) == len(words):
            for word, start, end in zip(words, (starts * ID_BYTES).tolist(), (ends * ID_BYTES).tolist()):
                self.words[word] = raw[start:end]
        else:
            lead = " " if self.kind == "spaced" else ""
            self.words.update((word, self._whole(lead + word)) for word in words)


def _joints(tokens: Iterable[str]) -> list[str]:
    """Shortest strings without which a text has neither a run of spaces nor a token across a space."""
    joints = ["  "]
    for token in sorted((token.strip("\ufffd") for token in tokens), key=len):  # a token may cut a letter's bytes
        if not any(joint in token for joint in joints):
            joints.append(token)
    return joints


def _kind(definition: dict) -> str:
    """``spaced``: a space opens a byte-level token. ``dropped``: white space only parts words."""
    if definition.get("post_processor") or definition["model"]["type"] != "BPE":
        return "whole"
    normalizer, pre = definition.get("normalizer"), definition.get("pre_tokenizer") or {}
    if not normalizer and pre.get("type") == "ByteLevel" and pre.get("use_regex", True) \
            and not pre.get("add_prefix_space"):
        return "spaced"
    normalizers = normalizer.get("normalizers", [normalizer]) if normalizer else []
    split = (pre.get("pretokenizers") or [{}])[0]
    keeps_no_space = split.get("type") == "Split" and split["behavior"] == "Removed" and split["invert"] \
        and "[^\\s" in split["pattern"].get("Regex", "")
    per_letter = {n["type"] for n in normalizers} <= {"NFC", "Lowercase", "Replace"}
    return "dropped" if keeps_no_space and per_letter else "whole"
