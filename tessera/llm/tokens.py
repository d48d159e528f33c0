"""Token ids of whole texts by a stored tokenizer, at the speed of a lookup.

The tokenizer's result for a text is the concatenation of its results for the
text's pieces, if the text is cut only where the tokenizer cuts as well. Pieces
repeat, so each worker keeps the ids of those it has met, in bounded memory, and
passes only new ones to the tokenizer.
"""

from __future__ import annotations

import json
import os
from array import array
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

CACHED_WORDS = 300_000
# Words given to the tokenizer at a time; its results take far more memory than the ids.
NEW_WORDS = 20_000
# Texts encoded at a time.
TEXTS = 3_000
# Marks that end a word; both kinds of tokenizer cut before a run of them.
MARKS = ".,;:!?%&$*#|"
# Latin letters whose lower case is one letter as well.
LETTERS = "".join(c for c in map(chr, range(0x180)) if c.isalpha() and len(c.lower()) == 1)
# A space between white space: there, the pieces of a byte-level text depend on each other.
INNER_SPACE = r"[\s\pZ\x0B\x1C-\x1F\x{85}] [\s\pZ\x0B\x1C-\x1F\x{85}]"


class TextEncoder:
    """Encodes texts to little-endian ids of ``dtype``, without special tokens
    added. ``drops_space``: the tokenizer drops white space; otherwise it joins
    a space to the word after it."""

    def __init__(self, path: str):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        self.tokenizer = Tokenizer.from_file(path)
        self.dtype = np.dtype("<u2" if self.tokenizer.get_vocab_size() <= 1 << 16 else "<u4")
        with open(path, encoding="utf-8") as file:
            steps = json.load(file)
        self.drops_space = '"invert": true' in json.dumps(steps["pre_tokenizer"])
        self.lowers = '"Lowercase"' in json.dumps(steps["normalizer"])
        self.special = [t["content"] for t in steps.get("added_tokens") or []]
        self.known: dict[bytes, bytes] = {}

    def _whole(self, texts: list[bytes]) -> list[bytes]:
        """Ids straight from the tokenizer."""
        code, out = "H" if self.dtype.itemsize == 2 else "I", []
        for at in range(0, len(texts), NEW_WORDS):
            plain = [t.decode("utf-8", "replace") for t in texts[at : at + NEW_WORDS]]
            found = self.tokenizer.encode_batch_fast(plain, add_special_tokens=False)
            out += [array(code, e.ids).tobytes() for e in found]
        return out

    def _word_ids(self, words: pa.Array) -> pa.Array:
        """The ids of each word. Each different one is looked up once."""
        coded = words.dictionary_encode()
        different = coded.dictionary.cast(pa.binary()).to_pylist()
        ids = list(map(self.known.get, different))
        gaps = [i for i, x in enumerate(ids) if x is None]
        new = [different[i] for i in gaps]
        learned = self._whole(new)
        for i, x in zip(gaps, learned, strict=True):
            ids[i] = x
        if len(self.known) + len(new) > CACHED_WORDS:
            self.known = {}
        self.known.update((w, x) for w, x in zip(new, learned, strict=True) if len(w) <= 200)
        return pa.array(ids, pa.binary()).take(coded.indices)

    def _piece_ids(self, pieces: pa.Array, before: str) -> pa.Array:
        """The ids of each piece, with ``before`` in front of it. Words of Latin
        letters are looked up without the marks that follow them, and in lower
        case if the tokenizer lowers it."""
        coded = pieces.dictionary_encode()
        whole = coded.dictionary
        word, marks = pc.ascii_rtrim(whole, MARKS), pc.utf8_ltrim(whole, LETTERS)
        plain = pc.and_(pc.equal(pc.utf8_ltrim(word, LETTERS), ""), pc.not_equal(word, ""))
        word = pc.if_else(plain, pc.utf8_lower(word) if self.lowers else word, whole)
        ids = self._word_ids(pc.binary_join_element_wise(before, word, ""))
        return pc.binary_join_element_wise(ids, self._word_ids(pc.if_else(plain, marks, "")), b"").take(coded.indices)

    def encode(self, texts: pa.Array) -> list[bytes]:
        """The ids of each text; none for null."""
        out = [i for at in range(0, len(texts), TEXTS) for i in self._some(texts.slice(at, TEXTS))]
        pa.default_memory_pool().release_unused()  # workers stay after their task
        return out

    def _some(self, texts: pa.Array) -> list[bytes]:
        texts = pc.fill_null(texts, "")
        cut = pc.ascii_split_whitespace(texts) if self.drops_space else pc.split_pattern(texts, " ")
        ids = self._piece_ids(cut.flatten(), "" if self.drops_space else " ")
        ends = np.frombuffer(ids.buffers()[1], dtype=np.int32)[ids.offset :]
        data = memoryview(ids.buffers()[2] or b"")
        bounds = cut.offsets.to_numpy() - cut.offsets[0].as_py()
        if self.drops_space:
            return [bytes(data[a:b]) for a, b in pairwise(ends[bounds].tolist())]
        # The first piece of a text has no space before it.
        first = self._piece_ids(pc.list_element(cut, 0), "").to_pylist() if len(cut) else []
        rest = zip(first, ends[bounds[:-1] + 1].tolist(), ends[bounds[1:]].tolist(), strict=True)
        out = [f + bytes(data[a:b]) for f, a, b in rest]
        unsure = pc.match_substring_regex(texts, INNER_SPACE)
        for mark in self.special:
            unsure = pc.or_(unsure, pc.match_substring(texts, mark))
        at = np.flatnonzero(unsure.to_numpy(zero_copy_only=False))
        for i, whole in zip(at, self._whole([texts[int(i)].as_py().encode() for i in at]), strict=True):
            out[i] = whole
        return out


_ENCODERS: dict[str, TextEncoder] = {}


def encoder(path: str) -> TextEncoder:
    """This worker's encoder for the tokenizer file at ``path``."""
    if path not in _ENCODERS:
        _ENCODERS[path] = TextEncoder(path)
    return _ENCODERS[path]


def tokenizer_file(name: str, folder: str | None = None) -> str:
    """Path of a tokenizer file; the folder defaults to ``TOKENIZER_DIR``."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)
