"""Token ids of whole texts, with each distinct word encoded once.

The vocabularies read here have no entries that cross from a word into the white space after it, so a
text's ids are those of its space-led words, one after the other. For each batch of texts, the words
are cut out and numbered by Arrow; only words that the worker has not met reach the encoder, and the
ids are joined back by the words' positions. Vocabulary files are read on Spark's driver and
shipped to the workers. The string of a special token inside a text is that token, as for the library whose files
these are, and the text on either side of it is encoded on its own.
"""

from __future__ import annotations

import ctypes
import json
import re
import unicodedata
from collections.abc import Callable, Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
import tiktoken
from pyarrow import fs

KEPT_WORDS = 100_000  # words a worker remembers, the first it meets; ids do not depend on it
BATCH_BYTES = 4 << 20
CUT = b"\xff"  # marks where words are cut; no UTF-8 text holds this byte
END = b"\n"  # stands for a word end inside the encoder; no part of a word holds white space

# Split pattern of byte-level vocabularies, and that of lower-cased vocabularies with word ends.
BYTE_LEVEL = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
WORD_LEVEL = r"""'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"""
WORD_END = "</w>"

SPACE_LED = re.compile(rb" ?[^ \t-\r]+|[ \t-\r]+(?![^ \t-\r])|[ \t-\r]")
PLAIN_WORD = re.compile(rb" [^ \t-\r](?:[^ ]*[^ \t-\r])?")
OTHER_SPACE = "[\\x{85}\\x{a0}\\x{1680}\\x{2000}-\\x{200a}\\x{2028}\\x{2029}\\x{202f}\\x{205f}\\x{3000}]"


def read_file(path: str) -> bytes:
    """The content of a vocabulary file, from any file system that Arrow knows."""
    system, inner = fs.FileSystem.from_uri(path)
    with system.open_input_stream(inner) as stream:
        return stream.read()


def release_memory() -> None:
    """Gives the free memory of a worker back to the machine, as the worker stays for later tasks."""
    pa.default_memory_pool().release_unused()
    if trim := getattr(ctypes.CDLL(None), "malloc_trim", None):  # of the C library on Linux
        trim(0)


def slices(batches: Iterator[pa.RecordBatch], text: int) -> Iterator[pa.RecordBatch]:
    """The same rows in batches of about ``BATCH_BYTES`` of text; a longer text is a batch of its own. Free memory is given
    back before and after."""
    release_memory()
    for batch in batches:
        sizes = pc.fill_null(pc.binary_length(batch.column(text)), 0).to_numpy(zero_copy_only=False)
        group = np.cumsum(sizes, dtype=np.int64) // BATCH_BYTES
        edges = [0, *(np.flatnonzero(np.diff(group)) + 1).tolist(), batch.num_rows]
        yield from (batch.slice(a, b - a) for a, b in zip(edges, edges[1:]) if b > a)
    release_memory()


def cut_at_spaces(texts: pa.Array, words: Callable[[bytes], list[bytes]], odd: str) -> pa.Array:
    """Lists of the words of binary ``texts``, each led by its space. Texts that match the pattern
    ``odd``, where a cut before every space would be wrong, are cut by ``words``."""
    marked = pc.replace_substring(texts, b" ", CUT + b" ")
    special = pc.match_substring_regex(texts.cast("string"), odd)
    if pc.any(special).as_py():
        own = [CUT.join(words(t)) for t in texts.filter(special).to_pylist()]
        marked = pc.replace_with_mask(marked, special, pa.array(own, marked.type))
    return pc.split_pattern(marked, CUT)


class WordTable:
    """Ids of distinct words, gathered for whole texts.

    ``encode`` takes a list of words and gives all their ids in one array, and each word's number of ids. ``special`` has
    the ids of strings that are one token wherever they stand."""

    def __init__(
        self,
        cut: Callable[[pa.Array], pa.Array],
        encode: Callable[[list[bytes]], tuple[np.ndarray, np.ndarray]],
        special: dict[bytes, int] | None = None,
    ) -> None:
        self.cut, self.encode, self.special = cut, encode, special or {}
        self.marks = re.compile(b"(" + b"|".join(map(re.escape, sorted(self.special, key=len, reverse=True))) + b")")
        self.known: dict[bytes, bytes] = {b"": b""}

    def words(self, texts: pa.Array) -> tuple[np.ndarray, pa.Array, list[bytes]]:
        """For UTF-8 binary texts: where each text's words begin, the number of each word, and the
        ids of each numbered word as little-endian unsigned 32-bit integers."""
        lists = self.cut(pc.fill_null(texts, b""))
        coded = lists.flatten().dictionary_encode()
        distinct = coded.dictionary.cast("binary").to_pylist()
        found = list(map(self.known.get, distinct))
        new = [i for i, ids in enumerate(found) if ids is None]
        if new:
            ids, counts = self.encode([distinct[i] for i in new])
            data, ends = ids.astype("<u4").tobytes(), (np.cumsum(counts) * 4).tolist()
            for i, start, end in zip(new, [0, *ends], ends):
                found[i] = data[start:end]
            room = max(0, KEPT_WORDS - len(self.known))
            self.known.update((distinct[i], found[i]) for i in new[:room])
        starts = lists.offsets.to_numpy()
        return starts - starts[0], coded.indices, found

    def ids(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """All ids of the texts in one array, and where each text's ids begin (and the last end)."""
        marked = [pc.match_substring(texts, mark) for mark in self.special]
        if not any(pc.any(found).as_py() for found in marked):
            return self._plain_ids(texts)
        parts = [self.marks.split(t) for t in pc.fill_null(texts, b"").to_pylist()]  # text and special tokens by turns
        ids, edges = self._plain_ids(pa.array([p for own in parts for p in own[::2]], "binary"))
        last = np.cumsum([len(own[::2]) for own in parts])
        places = np.delete(edges[1:], last - 1)  # after every part but a text's last
        ids = np.insert(ids, places, [self.special[p] for own in parts for p in own[1::2]])
        return ids, edges[np.r_[0, last]] + np.r_[0, last - np.arange(1, len(last) + 1)]

    def _plain_ids(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        starts, numbers, each = self.words(texts)
        ends = np.cumsum([0, *map(len, each)]) // 4
        table = pa.ListArray.from_arrays(pa.array(ends, "int32"), pa.array(np.frombuffer(b"".join(each), "<u4")))
        found = table.take(numbers)
        offsets = found.offsets.to_numpy() if len(found) else np.zeros(1, np.int32)
        return found.flatten().to_numpy(), (offsets - offsets[0])[starts].astype(np.int64)


def one_by_one(encode: Callable[[str], list[int]], words: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    ids = [encode(w.decode("utf-8", "replace")) for w in words]
    return np.array([i for own in ids for i in own], np.uint32), np.array([len(own) for own in ids], np.int64)


def in_one_text(
    encode: Callable[[str], list[int]], texts: list[str], marks: np.ndarray, first: bool, parts: np.ndarray | None = None
) -> tuple[np.ndarray, np.ndarray]:
    """Encodes ``texts`` as one text. ``marks`` tells which ids begin (``first``) or end a part, and ``parts`` how
    many of these each text has, by default one."""
    ids = np.array(encode("".join(texts)), np.uint32)
    edges = np.flatnonzero(marks[ids])
    edges = np.r_[edges, len(ids)] if first else np.r_[0, edges + 1]
    ends = np.arange(len(texts) + 1) if parts is None else np.r_[0, np.cumsum(parts)]
    return ids, np.diff(edges[ends])


@lru_cache(2)
def vocabulary(content: bytes) -> WordTable:
    """Encoder of a ``tokenizers`` JSON file of byte-pair type, byte-level or with word ends; one per
    worker and file. The byte-pair merges themselves are left to ``tiktoken``."""
    model = json.loads(content)
    special = {t["content"].encode(): t["id"] for t in model["added_tokens"]}
    word_ends = model["model"].get("end_of_word_suffix") == WORD_END
    # Byte-level vocabularies write printable Latin-1 bytes as themselves, the others as U+0100 onwards.
    plain = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    others = [b for b in range(256) if b not in plain]
    byte = {chr(b): b for b in plain} | {chr(256 + i): b for i, b in enumerate(others)}
    ranks, marks = {}, np.zeros(vocabulary_size(content), bool)
    for token, i in model["model"]["vocab"].items():
        if i not in special.values():
            end = word_ends and token.endswith(WORD_END)
            own = bytes(byte[c] for c in (token.removesuffix(WORD_END) if end else token)) + END * end
            ranks[own] = i
            marks[i] = end if word_ends else own.startswith(b" ")
    make = lambda pattern: tiktoken.Encoding("vocabulary", pat_str=pattern, mergeable_ranks=ranks, special_tokens={}).encode_ordinary
    if word_ends:
        return WordTable(lambda texts: pc.ascii_split_whitespace(texts.cast("string")), _word_level(make(r"[^\n]*\n"), marks), special)

    encode = make(BYTE_LEVEL)
    odd = f"[ \\t-\\r] |{OTHER_SPACE}"
    other = re.compile(re.sub(r"\\x\{(\w+)\}", lambda m: re.escape(chr(int(m[1], 16))), OTHER_SPACE))
    words = lambda text: [text] if other.search(text.decode("utf-8", "replace")) else SPACE_LED.findall(text)

    def encode_words(new: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
        """Words with one space, in front, can stand in one text; the first of a text and odd ones can't."""
        plain = np.array([PLAIN_WORD.fullmatch(w) is not None for w in new])
        together = in_one_text(encode, [w.decode("utf-8", "replace") for w, p in zip(new, plain) if p], marks, True)
        return interleaved(plain, together, one_by_one(encode, [w for w, p in zip(new, plain) if not p]))

    return WordTable(lambda texts: cut_at_spaces(texts, words, odd), encode_words, special)


def _word_level(encode: Callable[[str], list[int]], marks: np.ndarray) -> Callable[[list[bytes]], tuple[np.ndarray, np.ndarray]]:
    """Splits words into the parts that merge within themselves, each closed by ``END``."""
    split = regex.compile(WORD_LEVEL)

    def encode_words(new: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
        text = unicodedata.normalize("NFC", "\n".join(w.decode("utf-8", "replace") for w in new))
        lowered = text.lower() if "Σ" not in text else "".join(map(str.lower, text))
        parts = [split.findall(w) for w in lowered.split("\n")]
        texts = ["".join(p + "\n" for p in own) for own in parts]
        return in_one_text(encode, texts, marks, False, np.array([len(own) for own in parts]))

    return encode_words


def interleaved(first: np.ndarray, a: tuple[np.ndarray, np.ndarray], b: tuple[np.ndarray, np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
    """Ids and counts of all words, from those of the words marked in ``first`` and those of the others."""
    counts = np.zeros(len(first), np.int64)
    counts[first], counts[~first] = a[1], b[1]
    ids, own = np.zeros(counts.sum(), np.uint32), np.repeat(first, counts)
    ids[own], ids[~own] = a[0], b[0]
    return ids, counts


def vocabulary_size(content: bytes) -> int:
    model = json.loads(content)
    return 1 + max([*model["model"]["vocab"].values(), *(t["id"] for t in model["added_tokens"])])
