"""Token ids of whole texts for two kinds of vocabulary file, several times faster than the
tokenizers library computes them, and equal to its ids.

Byte-level vocabularies go through tiktoken, whose merge ranks are the ids themselves. In
vocabularies of lower-cased words, a word's last character carries an end mark; a space takes
its place, which no word holds, and then the same merging applies. There texts are also cut at
white space, and only the distinct chunks are encoded.
"""

from __future__ import annotations

import json
import os
import re

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
import tiktoken

# The split patterns of the two kinds of vocabulary; the first in possessive form,
# the second without the runs of letters.
BYTE_PARTS = r"""'(?:[sdmt]|ll|ve|re)| ?\p{L}++| ?\p{N}++| ?[^\s\p{L}\p{N}]++|\s++$|\s+(?!\S)|\s"""
_NOT_WORDS = regex.compile(r"'s|'t|'re|'ve|'m|'ll|'d|\p{N}|[^\s\p{L}\p{N}]+")  # the other parts are runs of letters
# Texts with other characters than these go to the library: Unicode versions and lower-casing
# rules agree on Latin, Greek, Cyrillic, kana and common Chinese characters and on punctuation,
# but for a few letters and separators. None of these characters combine with each other.
_UNSURE = (
    r"[\x1c-\x1f\x{130}\x{3a3}]|[^\x00-\x{24f}\x{391}-\x{3c9}\x{400}-\x{45f}\x{2010}-\x{2027}\x{20ac}"
    r"\x{3041}-\x{3096}\x{30a1}-\x{30fa}\x{4e00}-\x{9fa5}]"
)

_ENCODERS: dict[str, ByteEncoder | WordEncoder] = {}


def vocabulary_file(name: str, folder: str | None = None) -> str:
    """Path of a vocabulary file; the folder defaults to the one TOKENIZER_DIR names."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


def byte_letters() -> dict[str, int]:
    """The byte behind each visible character that byte-level vocabularies write."""
    shown = [*range(33, 127), *range(161, 173), *range(174, 256)]
    hidden = [b for b in range(256) if b not in shown]
    return {chr(b): b for b in shown} | {chr(256 + i): b for i, b in enumerate(hidden)}


def read_vocabulary(path: str) -> tuple[dict[bytes, int], dict[str, int]]:
    """(id by bytes, id by special string) of a vocabulary file; an end mark is byte 0xFF."""
    with open(path, encoding="utf-8") as f:
        spec = json.load(f)
    special = {t["content"]: t["id"] for t in spec["added_tokens"]}
    end, letters, ids = spec["model"].get("end_of_word_suffix"), byte_letters(), {}
    for token, i in spec["model"]["vocab"].items():
        if token not in special:
            marked = bool(end) and token.endswith(end)
            ids[bytes(letters[c] for c in (token[: -len(end)] if marked else token)) + b"\xff" * marked] = i
    return ids, special


class ByteEncoder:
    """Ids under a byte-level vocabulary; special strings inside a text become their ids."""

    def __init__(self, path: str):
        ranks, special = read_vocabulary(path)
        self.encoding = tiktoken.Encoding("bytes", pat_str=BYTE_PARTS, mergeable_ranks=ranks, special_tokens=special)

    def encode(self, texts: list[str]) -> list[np.ndarray]:
        return [self.encoding.encode_to_numpy(t, allowed_special="all") for t in texts]


class WordEncoder:
    """Ids under a vocabulary of lower-cased words, found once for each distinct chunk of the texts."""

    def __init__(self, path: str):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        from tokenizers import Tokenizer

        ids, special = read_vocabulary(path)
        ranks = {(token[:-1] + b" " if token[1:].endswith(b"\xff") else token): i for token, i in ids.items()}
        self.library = Tokenizer.from_file(path)
        self.words = tiktoken.Encoding("words", pat_str=r"[^ \n]++ |\n", mergeable_ranks=ranks, special_tokens={})
        self.unsure = "|".join([_UNSURE, *map(re.escape, special)])
        self.line_end = ranks[b"\n"]

    def encode(self, texts: list[str]) -> list[np.ndarray]:
        chunks = pc.ascii_split_whitespace(pa.array(texts, pa.large_string()))
        coded = chunks.values.dictionary_encode()
        code = coded.indices.to_numpy()
        flat, start, size = self._chunk_ids(coded.dictionary)
        sizes = size[code]
        stops = np.concatenate([[0], np.cumsum(sizes)])
        # An id's place in flat: that of its chunk there, and how far into the chunk it is.
        ids = flat[np.repeat(start[code] - stops[:-1], sizes) + np.arange(stops[-1])]
        unsure = pc.match_substring_regex(coded.dictionary, self.unsure).to_numpy(zero_copy_only=False)
        before = np.concatenate([[0], np.cumsum(unsure[code])])
        bounds = chunks.offsets.to_numpy()
        cuts, known = stops[bounds], np.diff(before[bounds]) == 0
        return [ids[a:b] if k else self._library_ids(t) for a, b, k, t in zip(cuts[:-1], cuts[1:], known, texts)]

    def _chunk_ids(self, chunks: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """(ids, start, size): chunk i has ids[start[i] : start[i] + size[i]]. Every chunk is a
        line, and every part of it ends in a space, which stands for the end mark."""
        lines = " \n".join([*chunks.to_pylist(), ""]).lower().replace("\x85", " ").replace("\xa0", " ")
        ids = self.words.encode_to_numpy(_NOT_WORDS.sub(r" \g<0> ", lines), disallowed_special=())
        ends = np.flatnonzero(ids == self.line_end)
        start = np.concatenate([[0], ends + 1])[:-1]
        return ids, start, ends - start

    def _library_ids(self, text: str) -> np.ndarray:
        return np.array(self.library.encode(text, add_special_tokens=False).ids, "<u4")


def encoder(path: str, kind: type = ByteEncoder) -> ByteEncoder | WordEncoder:
    """The worker process's encoder for a vocabulary, kept from task to task."""
    if path not in _ENCODERS:
        _ENCODERS[path] = kind(path)
    return _ENCODERS[path]
