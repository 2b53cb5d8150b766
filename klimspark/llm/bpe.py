"""Streaming BPE encoding with bounded lookahead, and incremental decoding.

``Encoder`` turns a text into the ids that the ``tokenizers`` library gives
for the same vocabulary file.  It reads the text piece by piece and emits
tokens once no later character can change them:

* White space (or, for byte-level vocabularies, a single space between two
  other characters) always ends a word, so everything before it is final.
* Inside a long word the merge list itself bounds how far a character can
  influence the tokens before it (``sufficient_lookahead``).  Tokens that end
  further back are emitted and the rest of the word is read on.

Words are merged by the library's BPE model and remembered in a table of
bounded size, so memory does not depend on the length of a text.
"""

from __future__ import annotations

import codecs
import json
import os
import re
from array import array
from collections.abc import Iterable, Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from klimspark.llm.tasks import groups_by_size, list_array

#: Characters read at a time, and the longest word that is merged whole.
PIECE_CHARS, WORD_CHARS = 1 << 20, 4096
#: Words remembered per Python worker since the last clear-out; older ones stay as long as they are used.
REMEMBERED = 500_000
_CONTROL_SPACE = re.compile("[\x1c-\x1f]")
_SPACES = re.compile("[\t-\r \x85\xa0  -     　]+")
_WORD_GAP = re.compile(r"(?<=\S) (?=\S)")
_LOOSE_SPACE = re.compile(r" \s|\s ")

#: A run of Latin letters and the marks after it, which every vocabulary here encodes apart.
_MARKED = re.compile("([A-Za-zÀ-ÖØ-öø-ÿ]+)([!#$%&)*,.:;?]{0,3})")
#: A line end between two words.
_LINE_END = re.compile(r"\n(?<=\S\n)(?=\S)")
#: How byte-level vocabularies write a space.
_SPACE = "\u0120"


def sufficient_lookahead(merges: Iterable[tuple[str, str]]) -> int:
    """Symbols after which text can no longer change a token.

    A difference in later text reaches back only through a chain of merges
    of rising rank: each takes the last common token ``left`` together with a
    token that begins where the previous link began.  The longest such chain,
    in symbols, is the bound.  Every merge must use symbols or results of
    earlier merges, and no two may give the same token.
    """
    reach: dict[str, int] = {}
    made: set[str] = set()
    longest = 0
    for left, right in merges:
        for part in (left, right):
            if len(part.replace("</w>", "_" if part == "</w>" else "")) > 1 and part not in made:
                raise ValueError(f"merge uses {part!r} before it is made")
        if left + right in made:
            raise ValueError(f"{left + right!r} is made twice")
        made.add(left + right)
        span = len(left) + max((reach.get(right[:i], 0) for i in range(1, len(right) + 1)), default=0)
        reach[left] = max(reach.get(left, 0), span)
        longest = max(longest, span)
    return longest


class Encoder:
    """Encodes texts with one vocabulary file of the ``tokenizers`` library."""

    def __init__(self, path: str) -> None:
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")  # Spark runs one task per core
        from tokenizers import Tokenizer

        self.library = Tokenizer.from_file(path)
        self.library.no_truncation()
        self.library.no_padding()
        with open(path, encoding="utf-8") as file:
            model = json.load(file)
        #: Words end at any white space and white space itself gives no token.
        self.drops_space = model["model"]["end_of_word_suffix"] is not None
        self.special = [t["content"] for t in model["added_tokens"]]
        merges = [tuple(m) if isinstance(m, list) else tuple(m.split(" ")) for m in model["model"]["merges"]]
        self.lookahead = sufficient_lookahead(merges)
        self.known: dict[str, bytes] = {}
        self.older: dict[str, bytes] = {}
        self.marks: dict[str, bytes] = {}
        self.model = self.library.model
        self.lowers = "Lowercase" in json.dumps(model["normalizer"])
        self.line_end = self._ids(["\n"])[0]
        self.opens = np.zeros(self.library.get_vocab_size(), bool)
        self.opens[[number for token, number in model["model"]["vocab"].items() if token[0] == _SPACE]] = True

    def encode(self, text: str | None) -> np.ndarray:
        """All ids of a text; null is an empty text."""
        return np.frombuffer(b"".join(self.stream(text or "")), np.uint32)

    def stream(self, text: str) -> Iterator[bytes]:
        """The ids as little-endian 32-bit integers, a piece of text at a time."""
        start = 0
        while start < len(text):
            end = self._cut(text, start)
            yield self._piece(text[start:end])
            start = end

    def _cut(self, text: str, start: int) -> int:
        """The last certain word boundary within a piece, else the next one after it."""
        end = start + PIECE_CHARS
        if end >= len(text):
            return len(text)
        while (end := text.rfind(" ", start + 1, end)) > start:
            if not text[end - 1].isspace() and not text[end + 1].isspace():
                return end
        gap = _WORD_GAP.search(text, start + PIECE_CHARS)
        return gap.start() if gap else len(text)

    def _piece(self, text: str) -> bytes:
        first = b""
        if self.drops_space:
            words = _SPACES.split(text) if _CONTROL_SPACE.search(text) else text.split()
        else:  # all words but the first begin with the space before them
            loose = text[:1] == " " or text[-1:] == " " or _LOOSE_SPACE.search(text)
            # A line end is a token of its own, so it can begin the word after it.
            start, *words = _WORD_GAP.split(text) if loose else _LINE_END.sub(" \n", text).split(" ")
            first = self._ids([start])[0]
        if len(self.known) > REMEMBERED:
            self.known, self.older = {}, self.known
        found = list(map(self.known.get, words))
        if None in found:
            long = self._learn({word for word, ids in zip(words, found, strict=True) if ids is None})
            found = list(map((self.known | long if long else self.known).get, words))
        return first + b"".join(found)

    def _learn(self, words: set[str]) -> dict[str, bytes]:
        """Remember the ids of new words, but return those of long ones."""
        long: dict[str, bytes] = {}
        others = []
        for word in words:
            if word in self.older:
                self.known[word] = self.older[word]
            elif found := _MARKED.fullmatch(word, word.startswith("\n")):
                run, mark = found.groups()
                whole = word[: len(word) - len(mark)]
                if len(word) > WORD_CHARS:
                    ids = b"".join(self._long_word(self._spaced(whole)))
                else:
                    ids = self.known.get(whole) or self.older.get(whole) or self._run(run, word.startswith("\n"))
                if mark and mark not in self.marks:
                    self.marks[mark] = self._ids([mark])[0]
                (long if len(word) > WORD_CHARS else self.known)[word] = ids + self.marks[mark] if mark else ids
            elif len(word) > WORD_CHARS:
                long[word] = b"".join(self._long_word(self._spaced(word)))
            else:
                others.append(word)
        self.known.update(zip(others, self._ids([self._spaced(word) for word in others]), strict=True))
        return long

    def _spaced(self, word: str) -> str:
        """The word as it stands in the text: after a space or, if it holds one, a line end."""
        return word if self.drops_space or word.startswith("\n") else " " + word

    def _run(self, letters: str, begins_line: bool) -> bytes:
        """The ids of a run of letters, which the library's model merges without splitting it first."""
        if self.lowers:
            letters = letters.lower()
        if not letters.isascii():
            letters = letters.encode().decode("latin-1").translate(_BYTES_AS_LETTERS)
        space = "" if self.drops_space or begins_line else _SPACE
        ids = array("I", [token.id for token in self.model.tokenize(space + letters)]).tobytes()
        return self.line_end + ids if begins_line else ids

    def _ids(self, words: list[str]) -> list[bytes]:
        """The ids of each word.

        The library reads them as one text.  A vocabulary that keeps spaces has
        tokens that begin with one, and so begin a word; for others, a
        special token stands between words.  Words that hold either are read
        alone.
        """
        odd = [word for word in words if word.find(" ", 1) > 0 or "<" in word or word.startswith("\n")] if len(words) > 1 else []
        if odd:
            found = dict(zip(odd, [self._ids([word])[0] for word in odd], strict=True))
            plain = [word for word in words if word not in found]
            found.update(zip(plain, self._ids(plain), strict=True))
            return [found[word] for word in words]
        between = self.special[0] if self.drops_space else ""
        ids = np.array(self.library.encode_batch_fast([between.join(words)], add_special_tokens=False)[0].ids, np.uint32)
        if len(words) < 2:
            return [ids.tobytes()] * len(words)
        if self.drops_space:
            edges = np.flatnonzero(ids == self.library.token_to_id(between))
            ids, edges = np.delete(ids, edges), edges - np.arange(len(edges))
        else:
            edges = np.flatnonzero(self.opens[ids])[1:]
        data, edges = ids.tobytes(), (4 * edges).tolist()
        return [data[begin:end] for begin, end in zip([0, *edges], [*edges, len(data)], strict=True)]

    def _long_word(self, word: str) -> Iterator[bytes]:
        """Emit the tokens of a word window by window as they become certain."""
        plain = word.isascii() and word.isalpha()  # one run of letters, one byte each
        window = max(WORD_CHARS, 4 * self.lookahead)
        start = 0
        while plain and len(word) - start > window:
            found = self.library.encode(word[start : start + window], add_special_tokens=False)
            ends = np.cumsum([len(t.removesuffix("</w>")) for t in found.tokens])
            certain = int(np.searchsorted(ends, window - self.lookahead, "right"))
            yield np.array(found.ids[:certain], np.uint32).tobytes()
            start += int(ends[certain - 1])
        yield np.array(self.library.encode(word[start:], add_special_tokens=False).ids, np.uint32).tobytes()


class Decoder:
    """Turns ids into text as they arrive, holding back unfinished characters.

    Gives what the library's ``decode(ids, skip_special_tokens=False)``
    gives: the bytes of a byte-level vocabulary as text, or, for a file
    without a decoder, its token strings with a space between them.
    """

    def __init__(self, path: str) -> None:
        with open(path, encoding="utf-8") as file:
            model = json.load(file)
        vocabulary = dict(model["model"]["vocab"]) | {t["content"]: t["id"] for t in model["added_tokens"]}
        plain = {t["content"] for t in model["added_tokens"]}
        self.spaced = model["decoder"] is None
        self.table = [b""] * (max(vocabulary.values()) + 1)
        letters = _byte_letters()
        for token, number in vocabulary.items():
            whole = self.spaced or token in plain
            self.table[number] = token.encode() if whole else bytes(letters[c] for c in token)
        self.restart()

    def restart(self) -> None:
        self.state = codecs.getincrementaldecoder("utf-8")("replace")
        self.begun = False

    def feed(self, ids: np.ndarray) -> str:
        """The text that these ids complete."""
        table = self.table
        data = (b" " if self.spaced else b"").join([table[i] for i in ids.tolist()])
        if self.spaced and self.begun and len(ids):
            data = b" " + data
        self.begun |= len(ids) > 0
        return self.state.decode(data)

    def decode(self, ids: np.ndarray) -> str:
        self.restart()
        pieces = [self.feed(ids[i : i + PIECE_CHARS]) for i in range(0, len(ids), PIECE_CHARS)]
        return "".join(pieces) + self.state.decode(b"", final=True)


def _byte_letters() -> dict[str, int]:
    """The printable character that byte-level vocabularies write for each byte."""
    printable = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    others = [b for b in range(256) if b not in printable]
    return {chr(b): b for b in printable} | {chr(256 + i): b for i, b in enumerate(others)}


#: The same, to write text that was read as Latin-1.
_BYTES_AS_LETTERS = {byte: letter for letter, byte in _byte_letters().items()}


@lru_cache(maxsize=2)
def encoder(path: str) -> Encoder:
    """One encoder per Python worker and file, so its remembered words last."""
    return Encoder(path)


@lru_cache(maxsize=2)
def decoder(path: str) -> Decoder:
    return Decoder(path)


def encode_and_decode(docs: DataFrame, vocabulary: str, key: str = "doc_id", text: str = "text") -> DataFrame:
    """Each document's ``ids`` and the text ``decoded`` from them.

    One row per input row: ``key``, ``ids`` (array of int) and ``decoded``.
    Null and empty texts have no ids and decode to an empty text.
    ``vocabulary`` is a file path that every executor can open.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode, decode = encoder(vocabulary).encode, decoder(vocabulary).decode
        for batch in batches:
            at = 0
            for texts in groups_by_size(batch.column(1).to_pylist()):
                ids = [encode(t) for t in texts]
                columns = [batch.column(0).slice(at, len(texts)), list_array(ids, np.int32), pa.array(map(decode, ids), pa.string())]
                yield pa.RecordBatch.from_arrays(columns, ["key", "ids", "decoded"])
                at += len(texts)

    rows = docs.select(F.col(key).alias("key"), F.col(text).cast("string").alias("text"))
    schema = f"key {rows.schema['key'].dataType.simpleString()}, ids array<int>, decoded string"
    return rows.mapInArrow(run, schema).withColumnRenamed("key", key)
