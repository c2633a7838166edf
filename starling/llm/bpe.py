"""Byte-level BPE encoding by a transducer, and streaming decoding.

A sequence of tokens is the BPE encoding of its bytes exactly when each two
neighbours stay apart if they are encoded together.  That makes encoding the
work of a finite-state transducer: it reads a piece byte by byte, keeps every
way in which the last bytes may still become tokens, and emits tokens once all
ways agree on them.  States and arcs are built from the merge ranks when a text
first needs them, and there are no more states than beginnings of tokens.
"""

from __future__ import annotations

import base64
import codecs
import hashlib
from array import array
from collections.abc import Iterable, Iterator
from functools import lru_cache

import numpy as np
import pandas as pd
import regex
from pyspark.sql import Column
from pyspark.sql import functions as F

from starling.llm.common import Memo

#: How the vocabularies of this kind split a text before any merge.
SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
#: Kept in each Python worker: encoded pieces, and pairs of tokens with whether they stay apart.
KEPT_WORDS, KEPT_PAIRS = 120_000, 200_000
#: Bytes of a piece that are read before tokens are emitted.
LOOKAHEAD = 256
#: Ids that are decoded at a time.
DECODED_AT_ONCE = 4096
END, LONGER, SHORTEST = -1, -2, -3
#: Stands before the first token of a piece.
START = -1


class MergeTransducer:
    """Encodes one piece at a time by ``ranks`` (token bytes to id, lower ids merge first).

    A token may start at any byte, which makes the plain machine
    nondeterministic: it is inside every token that the last bytes can begin.
    The longest of these beginnings determines the others, so it names the
    state of the deterministic machine.  A state has an arc for each byte that
    was read there so far, and at ``END`` the tokens that end there.
    """

    def __init__(self, ranks: dict[bytes, int]):
        self.ranks = ranks
        self.tokens = {i: t for t, i in ranks.items()}
        self.beginnings = {t[:k] for t in ranks for k in range(len(t) + 1)}
        self.states: dict[bytes, dict] = {}
        self.start = self.state(b"")
        self.apart = Memo(self.tokens_stay_apart, KEPT_PAIRS)
        self.parts: dict[bytes, tuple[bytes, bytes] | None] = {}

    def state(self, read: bytes) -> dict:
        """The state after ``read``: its longest end that begins a token."""
        while read not in self.beginnings:
            read = read[1:]
        if read not in self.states:
            ends = [read[k:] for k in range(len(read)) if read[k:] in self.ranks]
            tokens = [(self.ranks[t], len(t)) for t in ends]
            self.states[read] = {"read": read, END: tokens, LONGER: tokens[:-1], SHORTEST: tokens[-1] if tokens else None}
        return self.states[read]

    def encode(self, piece: bytes) -> list[int]:
        """Ids of a piece.

        The encoding of each beginning of the piece is unique, and so is its
        last token: the one that stays apart from the last token before it.
        """
        if piece in self.ranks:
            return [self.ranks[piece]]
        if len(piece) <= LOOKAHEAD:
            return self.encode_at_once(piece)
        ids: list[int] = []
        last: list[tuple[int, int]] = []  # for each byte since the last emitted token: the token that ends there, its length
        before, state, apart = None, self.start, self.apart
        for read in range(0, len(piece), LOOKAHEAD):
            for at, byte in enumerate(piece[read : read + LOOKAHEAD], len(last)):
                state = state.get(byte) or self.arc(state, byte)
                for token in state[END]:
                    start = at - token[1]
                    if start >= 0:
                        if apart[last[start][0], token[0]]:
                            break
                    elif start == -1 and (before is None or apart[before, token[0]]):
                        break
                last.append(token)
            if read + LOOKAHEAD < len(piece) and (done := self.agreed(last, len(state["read"]))):
                ids += self.chain(last[:done])
                before, last = ids[-1], last[done:]
        return ids + self.chain(last)

    def encode_at_once(self, piece: bytes) -> list[int]:
        """Ids of a piece from which nothing is emitted before its end, as of nearly all.

        Some token must end at each byte, so the last one left needs no test.
        """
        lasts, lengths = [START], [0]  # the last token of each beginning of the piece, its length
        state, apart = self.start, self.apart
        for at, byte in enumerate(piece, 1):
            state = state.get(byte) or self.arc(state, byte)
            for token, length in state[LONGER]:
                if apart[lasts[at - length], token]:
                    break
            else:
                token, length = state[SHORTEST]
            lasts.append(token)
            lengths.append(length)
        ids = []
        while at:
            ids.append(lasts[at])
            at -= lengths[at]
        ids.reverse()
        return ids

    def arc(self, state: dict, byte: int) -> dict:
        state[byte] = self.state(state["read"] + bytes((byte,)))
        return state[byte]

    @staticmethod
    def chain(last: list[tuple[int, int]]) -> list[int]:
        """The tokens that lead to the end of ``last``."""
        ids, at = [], len(last)
        while at > 0:
            token, length = last[at - 1]
            ids.append(token)
            at -= length
        return ids[::-1]

    @staticmethod
    def agreed(last: list[tuple[int, int]], unfinished: int) -> int:
        """How many bytes are encoded alike whichever way the text goes on.

        The next token to end can only start within the ``unfinished`` last
        bytes; the ways that lead to these places share their first tokens.
        """
        ways = set(range(len(last) - unfinished, len(last) + 1))
        while len(ways) > 1:
            furthest = max(ways)
            ways.remove(furthest)
            ways.add(furthest - last[furthest - 1][1])
        return max(0, *ways)

    def tokens_stay_apart(self, pair: tuple[int, int]) -> bool:
        left, right = pair
        return left == START or self.stay_apart(self.tokens[left], self.tokens[right])

    def stay_apart(self, left: bytes, right: bytes) -> bool:
        """Whether encoding ``left + right`` gives these two tokens again.

        Goes back in time from the finished tokens through the parts that met
        at the boundary: they would have merged if their pair's rank came
        before the merges that used them up (on the right: or at the same time,
        as the leftmost of equal pairs merges first).
        """
        used_left = used_right = len(self.ranks) + 1
        ranks = self.ranks
        while True:
            rank = ranks.get(left + right)
            if rank is not None and rank < used_left and rank <= used_right:
                return False
            # Undo the later of the two merges.
            if len(left) > 1 and (len(right) == 1 or ranks[left] >= ranks[right]):
                used_left = ranks[left]
                parts = self.split(left)
                if parts is None:
                    return False
                left = parts[1]
            elif len(right) > 1:
                used_right = ranks[right]
                parts = self.split(right)
                if parts is None:
                    return False
                right = parts[0]
            else:
                return True

    def split(self, token: bytes) -> tuple[bytes, bytes] | None:
        """The two parts whose merge makes ``token``; None if merges never make it."""
        if token not in self.parts:
            parts = [token[k : k + 1] for k in range(len(token))]
            while len(parts) > 2:
                ranked = [(self.ranks.get(a + b, END), k) for k, (a, b) in enumerate(zip(parts, parts[1:]))]
                rank, k = min((r for r in ranked if r[0] != END), default=(END, 0))
                if rank == END:
                    break
                parts[k : k + 2] = [parts[k] + parts[k + 1]]
            self.parts[token] = tuple(parts) if len(parts) == 2 else None
        return self.parts[token]


class BytePairCodec:
    """Encodes whole texts to ids and decodes ids, by a file of merge ranks."""

    def __init__(self, path: str, pattern: str = SPLIT_PATTERN):
        with open(path, "rb") as f:
            self.ranks = {base64.b64decode(t): int(i) for t, i in map(bytes.split, f)}
        self.transducer = MergeTransducer(self.ranks)
        self.tokens = self.transducer.tokens
        self.pieces = regex.compile(pattern)
        self.words = Memo(self.encode_piece, KEPT_WORDS)

    def encode_piece(self, piece: str) -> bytes:
        return array("I", self.transducer.encode(piece.encode())).tobytes()

    def encode(self, text: str) -> array:
        """Ids of a whole text, without special tokens."""
        ids = array("I")
        ids.frombytes(b"".join(map(self.words.__getitem__, self.pieces.findall(text))))
        return ids

    def decode(self, ids: Iterable[int]) -> Iterator[str]:
        """The text of a stream of ids, in parts.

        A token may end inside a character.  The incremental UTF-8 decoder
        keeps such bytes until the next part completes them; bytes that are
        never completed become U+FFFD.
        """
        utf8 = codecs.getincrementaldecoder("utf-8")("replace")
        ids = list(ids)
        for k in range(0, len(ids), DECODED_AT_ONCE):
            yield utf8.decode(b"".join(map(self.tokens.__getitem__, ids[k : k + DECODED_AT_ONCE])))
        yield utf8.decode(b"", final=True)


@lru_cache(maxsize=2)
def codec(path: str) -> BytePairCodec:
    """One codec for all tasks of a Python worker."""
    return BytePairCodec(path)


def encode(text: Column, path: str) -> Column:
    """Token ids (array of int) of each text.  Null and empty texts have none.

    ``path`` is a file of merge ranks that every executor can open.
    """

    @F.pandas_udf("array<int>")
    def ids(texts: Iterator[pd.Series]) -> Iterator[pd.Series]:
        bpe = codec(path)
        for batch in texts:
            yield pd.Series([np.array(bpe.encode(t or ""), np.int32) for t in batch], dtype=object)

    return ids(text)


def decode(ids: Column, path: str) -> Column:
    """Text of each array of token ids; null gives an empty text."""

    @F.pandas_udf("string")
    def text(arrays: Iterator[pd.Series]) -> Iterator[pd.Series]:
        bpe = codec(path)
        for batch in arrays:
            yield pd.Series(["".join(bpe.decode(a if a is not None else ())) for a in batch], dtype=object)

    return text(ids)


def encode_checked(text: Column, path: str) -> Column:
    """A struct of ``token_ids``, as ``encode`` gives them, and ``restored``:
    whether they decode to the text again.  One Python worker does both."""

    @F.pandas_udf("token_ids array<int>, restored boolean")
    def checked(texts: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        bpe = codec(path)
        for batch in texts:
            ids = [np.array(bpe.encode(t or ""), np.int32) for t in batch]
            restored = ["".join(bpe.decode(i)) == (t or "") for i, t in zip(ids, batch)]
            yield pd.DataFrame({"token_ids": pd.Series(ids, dtype=object), "restored": pd.Series(restored, dtype=bool)})

    return checked(text)


def round_trip_digest(text: Column, path: str) -> Column:
    """Encode each text, decode its ids, and return digests of both.

    A struct of ``n_tokens`` (long), ``ids_sha256`` (of the ids as
    little-endian unsigned 32-bit integers) and ``decoded_sha256`` (of the
    decoded text in UTF-8).  The ids themselves never leave the task.
    """

    @F.pandas_udf("n_tokens long, ids_sha256 string, decoded_sha256 string")
    def digest(texts: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        bpe = codec(path)
        for batch in texts:
            rows = []
            for t in batch:
                ids = bpe.encode(t or "")
                decoded = hashlib.sha256()
                for part in bpe.decode(ids):
                    decoded.update(part.encode())
                rows.append((len(ids), hashlib.sha256(ids.tobytes()).hexdigest(), decoded.hexdigest()))
            yield pd.DataFrame(rows, columns=["n_tokens", "ids_sha256", "decoded_sha256"])

    return digest(text)
