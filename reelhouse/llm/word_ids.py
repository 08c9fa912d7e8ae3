"""Token ids of texts, put together from those of their words.

Byte-pair encoders work on one word at a time, and few words make up most of a
corpus. Each word is therefore encoded once for many texts.
"""

from __future__ import annotations

import json
import os
import re
from collections.abc import Callable, Iterable, Iterator
from functools import lru_cache
from typing import Any

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

REMEMBERED_CHARACTERS = 1 << 20
BATCH_CHARACTERS = 1 << 20
ENCODED_CHARACTERS = 1 << 23
WORDS_AT_ONCE = 1 << 14
# White space as byte-level tokenizers see it, and what they never merge: a word with at
# most one space before it, the white space before that, or another single white space.
SPACE = "\t-\r \x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000"
SPACED_WORDS = re.compile(f" ?[^{SPACE}]+|[{SPACE}]+(?![^{SPACE}])|[{SPACE}]")
LATIN = "A-Za-zÀ-ÖØ-öø-ÿ"
LATIN_WORD = re.compile(f" ?[{LATIN}]+")
LETTER_AND_SIGN = rf"([{LATIN}])([!-/:-@\[-`{{-~])"


class WordMemory:
    """What `encode` returns for each word, kept for the words used last.

    Two generations of up to `limit` characters each: when the younger is full
    it becomes the older, and words not used since then are forgotten.
    """

    def __init__(self, encode: Callable[[list[str]], Iterable[Any]], limit: int | None = None):
        self.encode, self.limit, self.young, self.old, self.characters = encode, limit or REMEMBERED_CHARACTERS, {}, {}, 0

    def know(self, words: set[str]) -> dict[str, Any]:
        """A mapping that holds all the given words, valid until the next call."""
        if self.characters > self.limit:
            self.old, self.young, self.characters = self.young, {}, 0
        missing = words.difference(self.young)
        again = missing.intersection(self.old)
        self.young.update((word, self.old[word]) for word in again)
        new = list(missing - again)
        self.young.update(zip(new, self.encode(new), strict=True))
        self.characters += sum(map(len, missing))
        return self.young


def batches_of_texts(texts: Iterable[str | None], characters: int = BATCH_CHARACTERS) -> Iterator[list[str]]:
    """Texts in lists of about as many characters, null as empty."""
    held, size = [], 0
    for text in texts:
        held.append(text or "")
        size += len(held[-1])
        if size > characters:
            yield held
            held, size = [], 0
    if held:
        yield held


def id_type(tokenizer) -> str:
    """The shorter of two unsigned little-endian types that holds all ids of a tokenizer."""
    return "<u2" if max(tokenizer.get_vocab().values()) < 1 << 16 else "<u4"


def vocabulary_type(model: str) -> str:
    """`id_type` for a tokenizer's definition."""
    from tokenizers import Tokenizer

    return id_type(Tokenizer.from_str(model))


def byte_characters() -> dict[int, str]:
    """The character that stands for each byte in byte-level vocabularies: printable
    Latin-1 for itself, the others in order from U+0100."""
    printable = {*range(33, 127), *range(161, 173), *range(174, 256)}
    others = iter(range(256, 512))
    return {b: chr(b if b in printable else next(others)) for b in range(256)}


def spaced_words(texts: pa.Array) -> pa.Array:
    """`texts` with a NUL before each word and the space that belongs to it."""
    marked = pc.replace_substring(pc.replace_substring(texts, " ", "\0 "), "\n", "\0\n\0")
    runs = pc.match_substring_regex(texts, f"[{SPACE}]{{2}}")
    found = ["\0".join(SPACED_WORDS.findall(text)) for text in texts.filter(runs).to_pylist()]
    return pc.replace_with_mask(marked, runs, pa.array(found, texts.type))


def bare_words(texts: pa.Array) -> pa.Array:
    """`texts` with a NUL in place of each space and line end."""
    return pc.replace_substring(pc.replace_substring(texts, " ", "\0"), "\n", "\0")


def word_marker(definition: dict) -> Callable[[pa.Array], pa.Array] | None:
    """How to mark the words that a tokenizer encodes like the whole text, or None where that is not known.

    Known are byte-level tokenizers that keep white space with the words, and those
    that drop it and never join what it separates.
    """
    before, normalizer = definition["pre_tokenizer"] or {}, definition["normalizer"]
    if before["type"] == "ByteLevel" and before["use_regex"] and not before["add_prefix_space"] and not normalizer:
        return spaced_words
    steps = [step["type"] for step in before.get("pretokenizers", [])]
    changes = {step["type"] for step in (normalizer or {}).get("normalizers", [])}
    if steps == ["Split", "ByteLevel"] and before["pretokenizers"][0]["behavior"] == "Removed" and changes <= {"NFC", "Replace", "Lowercase"}:
        return bare_words
    return None


class TextEncoder:
    """Ids of whole texts in the type `dtype`, equal to those of one plain call of the tokenizer.

    Texts are cut into words, and signs from the letters before them, so that the
    different words of ENCODED_CHARACTERS are few. Those of Latin letters go straight to
    the tokenizer's model, which is twice as fast as its text pipeline.
    """

    def __init__(self, model: str):
        # Spark already runs a task per core; more threads in each would only contend.
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_str(model)
        self.model = self.tokenizer.model
        definition = json.loads(model)
        self.lower = '"Lowercase"' in json.dumps(definition["normalizer"])
        self.dtype = id_type(self.tokenizer)
        self.mark = word_marker(definition)
        # Texts that hold the mark, or a token that can span several words, are not cut.
        added = [re.escape(token.content) for token in self.tokenizer.get_added_tokens_decoder().values()]
        self.uncut = "(?i)" + "|".join(["\\x00", *added])
        self.characters = byte_characters()
        self.id_bytes = [np.array(i, self.dtype).tobytes() for i in range(max(self.tokenizer.get_vocab().values()) + 1)]

    def _unit(self, text: str) -> bytes:
        """Ids of text that the pipeline would hand to the model in one piece."""
        if not text.isalpha() or not text.isascii():
            text = text.encode().decode("latin-1").translate(self.characters)
        return b"".join([self.id_bytes[t.id] for t in self.model.tokenize(text)])

    def _plain(self, texts: list[str]) -> Iterator[bytes]:
        return (np.array(e.ids, self.dtype).tobytes() for e in self.tokenizer.encode_batch_fast(texts, add_special_tokens=False))

    def _words(self, words: list[str]) -> pa.Array:
        latin = [LATIN_WORD.fullmatch(word) is not None for word in words]
        rest = self._plain([word for word, known in zip(words, latin, strict=True) if not known])
        ids = [self._unit(word.lower() if self.lower else word) if known else next(rest) for word, known in zip(words, latin, strict=True)]
        return pa.array(ids, pa.binary())

    def _different(self, words: pa.Array) -> pa.Array:
        """Ids of each word, a few words at a time, as Python's strings take much memory."""
        starts = range(0, len(words), WORDS_AT_ONCE)
        return pa.concat_arrays([pa.array([], pa.binary()), *(self._words(words[k : k + WORDS_AT_ONCE].to_pylist()) for k in starts)])

    def _joined(self, texts: pa.Array) -> pa.Array:
        """Ids of each text, from those of its words."""
        marked = pc.replace_substring_regex(self.mark(texts), LETTER_AND_SIGN, "\\1\0\\2")
        words = pc.split_pattern(marked, "\0")
        starts, places = words.offsets, words.values.dictionary_encode()
        del marked, words
        return pc.binary_join(pa.ListArray.from_arrays(starts, self._different(places.dictionary).take(places.indices)), b"")

    def encode(self, texts: Iterable[str | None]) -> Iterator[bytes]:
        if not self.mark:
            for batch in batches_of_texts(texts):
                yield from self._plain(batch)
            return
        for batch in batches_of_texts(texts, ENCODED_CHARACTERS):
            column = pa.array(batch, pa.string())
            uncut = pc.match_substring_regex(column, self.uncut)
            whole = self._plain(column.filter(uncut).to_pylist())
            joined = self._joined(pc.if_else(uncut, "", column))
            for text, is_whole in zip(joined, uncut, strict=True):
                yield next(whole) if is_whole.as_py() else text.as_py()
            del column, uncut, joined
            # Idle workers would keep what Arrow no longer uses.
            pa.default_memory_pool().release_unused()


@lru_cache(maxsize=1)
def text_encoder(model: str) -> TextEncoder:
    """One encoder per worker process, so that its tables outlive a task."""
    return TextEncoder(model)
