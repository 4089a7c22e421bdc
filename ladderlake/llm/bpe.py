"""Byte-level BPE encoding, by a finite-state transducer where pieces are long, and streaming decoding.

Words are short and many occur once, so their bytes are merged pair by pair,
which keeps nothing.  That takes quadratic time, so longer pieces go through the
transducer.

A token sequence is the BPE encoding of its bytes exactly if every two
neighbours are the encoding of their own bytes.  The transducer therefore reads
byte by byte and follows all token boundaries that can still become part of the
encoding.  A set of such readings is one state; tokens on which all readings
agree are emitted.  States and transitions are worked out when a text first
needs them and then kept while there is room, so common text runs through known
transitions, and a long unbroken piece takes time in proportion to its length.
"""

import base64
import codecs
import marshal
from collections.abc import Iterable, Iterator

import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql.types import BinaryType, StringType, StructField, StructType

from ladderlake.llm.sharing import share

#: Splits text into the pieces that are encoded separately.
PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
#: What one task keeps at most; further transitions are worked out whenever they are needed.
MAX_PIECES, MAX_TRANSITIONS = 150_000, 250_000
#: After so many transitions worked out without room for them, a task starts afresh, as its texts have changed.
MAX_MISSES = 4 * MAX_TRANSITIONS
#: Pieces of at most so many bytes are merged pair by pair.
MAX_MERGED = 32
#: Stands for a state that is not kept.
LOOSE = -1
#: Texts whose results are handed on together, which bounds a task's memory.
ROWS = 256
#: A rank above all others, for what does not merge.
NEVER = 1 << 31
BYTES = [bytes((byte,)) for byte in range(256)]


class Pieces(dict):
    """Encodings of text pieces as little-endian 32-bit ids, worked out on demand."""

    def __init__(self, transducer: "Transducer"):
        self.transducer = transducer

    def __missing__(self, piece: str) -> bytes:
        if len(self) >= MAX_PIECES:
            self.clear()
        data = piece.encode("utf-8", "replace")
        ids = self.transducer.merged(data) if len(data) <= MAX_MERGED else self.transducer.encode(data)
        if len(piece) < 64:
            self[piece] = ids
        return ids


class Transducer:
    """BPE encoder over ``ranks``, a mapping from token bytes to ids in merge order."""

    def __init__(self, ranks: dict[bytes, int]):
        self.ranks = ranks
        self.prefixes = {token[:k] for token in ranks for k in range(1, len(token))}
        #: Parts at the left and at the right edge of tokens, see ``edge``.
        self.edges: tuple[dict, dict] = {}, {}
        self.reset()

    def reset(self) -> None:
        #: By the ids of two neighbours, see ``follows``.
        self.fits: dict[int, bool] = {}
        #: A reading is the bytes since its last token, that token, and ids not yet emitted.
        #: The readings of a state are kept packed, which takes a quarter of the memory.
        start = marshal.dumps(((b"", b"", b""),), 2)
        self.states = {start: 0}
        self.readings = [start]
        #: Next state and emitted ids by 256 * state + byte.
        self.steps: dict[int, tuple[int, bytes]] = {}
        #: Readings of the latest state that is not kept, and how many transitions found no room.
        self.loose, self.misses = start, 0

    def merge(self, data: bytes, least: int = 1) -> list[bytes]:
        """Parts of a few bytes after merging the lowest-ranked neighbours until ``least`` are left or none merge."""
        rank = self.ranks.get
        parts = [BYTES[byte] for byte in data]
        # Rank of each part merged with the next one.
        joint = [rank(a + b, NEVER) for a, b in zip(parts, parts[1:])]
        while len(parts) > least:
            lowest = min(joint)
            if lowest == NEVER:
                break
            k = joint.index(lowest)
            parts[k : k + 2] = [parts[k] + parts[k + 1]]
            del joint[k]
            if k:
                joint[k - 1] = rank(parts[k - 1] + parts[k], NEVER)
            if k < len(joint):
                joint[k] = rank(parts[k] + parts[k + 1], NEVER)
        return parts

    def merged(self, data: bytes) -> bytes:
        """Ids of a short ``data`` as in ``encode``, without any table."""
        return b"".join(self.ranks[token].to_bytes(4, "little") for token in self.merge(data))

    def edge(self, token: bytes, side: int) -> list[tuple[bytes, int]]:
        """Parts that stand at one edge of ``token`` while it is merged, the last first, and when each is merged.

        ``side`` is 0 for the left edge and -1 for the right one.  Of equal
        merges the leftmost comes first, so a part at the left edge can still
        join what precedes it at the rank of its own merge.
        """
        known = self.edges[side].get(token)
        if known is None:
            known = [(token, NEVER)]
            if len(token) > 1:
                (half, _), *inner = self.edge(self.merge(token, 2)[side], side)
                known += [(half, self.ranks[token] + (side == 0)), *inner]
            self.edges[side][token] = known
        return known

    def follows(self, token: bytes, last: bytes) -> bool:
        """Whether ``last`` and ``token`` can stand side by side in an encoding.

        They cannot if parts at their common border merge with each other
        before both have merged into their own tokens.
        """
        pair = (self.ranks[last] + 1 if last else 0) << 32 | self.ranks[token]
        known = self.fits.get(pair)
        if known is None:
            if last:
                known = self.follows(token, b"") and not any(
                    self.ranks.get(left + right, NEVER) < min(left_until, right_until)
                    for left, left_until in self.edge(last, -1)
                    for right, right_until in self.edge(token, 0)
                )
            else:
                known = self.merge(token) == [token]
            if len(self.fits) < MAX_TRANSITIONS:
                self.fits[pair] = known
        return known

    def open_in(self, state: int) -> tuple[tuple[bytes, bytes, bytes], ...]:
        """Readings of a state."""
        return marshal.loads(self.loose if state == LOOSE else self.readings[state])

    def step(self, state: int, byte: int) -> tuple[int, bytes]:
        """Next state and emitted ids after ``byte``, kept for the next time if there is room."""
        open_readings, boundary, added = [], None, BYTES[byte]
        for begun, last, pending in self.open_in(state):
            token = begun + added
            if token in self.prefixes:
                open_readings.append((token, last, pending))
            if boundary is None and token in self.ranks and self.follows(token, last):
                boundary = b"", token, pending + self.ranks[token].to_bytes(4, "little")
        open_readings.append(boundary)
        # The first and the last in order agree only on what all agree on.
        emitted = boundary[2]
        if len(open_readings) > 1:
            waiting = [pending for _, _, pending in open_readings]
            low, high = min(waiting), max(waiting)
            agreed = len(low) // 4 * 4
            while low[:agreed] != high[:agreed]:
                agreed -= 4
            emitted = low[:agreed]
        if emitted:
            open_readings = [(begun, last, pending[len(emitted) :]) for begun, last, pending in open_readings]
        readings = marshal.dumps(tuple(open_readings), 2)
        target = self.states.get(readings, LOOSE)
        if len(self.steps) >= MAX_TRANSITIONS or state == LOOSE:
            self.loose, self.misses = readings, self.misses + 1
            return target, emitted
        if target == LOOSE:
            target = self.states[readings] = len(self.readings)
            self.readings.append(readings)
        self.steps[256 * state + byte] = found = target, emitted
        return found

    def encode(self, data: bytes) -> bytes:
        """Ids of ``data``, four little-endian bytes each."""
        if self.misses > MAX_MISSES:
            self.reset()
        state, out, known = 0, [], self.steps.get
        for byte in data:
            state, emitted = known(256 * state + byte) or self.step(state, byte)
            if emitted:
                out.append(emitted)
        # The reading that ends here is the last one of its state.
        out.append(self.open_in(state)[-1][2])
        return b"".join(out)


class Tokenizer:
    """Encodes texts and decodes ids by one rank file."""

    def __init__(self, ranks: dict[bytes, int], pattern: str = PATTERN):
        self.ranks, self.pattern = ranks, pattern
        self.ready = False

    def prepare(self) -> None:
        """Build what each Python worker needs once, and then keeps between tasks."""
        if not self.ready:
            self.find = regex.compile(self.pattern).findall
            self.pieces = Pieces(Transducer(self.ranks))
            self.tokens = [b""] * (max(self.ranks.values()) + 1)
            for token, token_id in self.ranks.items():
                self.tokens[token_id] = token
            self.ready = True

    def encode(self, text: str) -> bytes:
        return b"".join(map(self.pieces.__getitem__, self.find(text)))

    def decode(self, ids: Iterable[int], chunk: int = 65_536) -> Iterator[str]:
        """Text of ``ids`` piece by piece; a character split between tokens waits for its last byte."""
        machine = codecs.getincrementaldecoder("utf-8")("replace")
        ids = memoryview(ids)
        for at in range(0, len(ids), chunk):
            yield machine.decode(b"".join(map(self.tokens.__getitem__, ids[at : at + chunk])))
        yield machine.decode(b"", final=True)


def read_ranks(path: str) -> dict[bytes, int]:
    """Token bytes and ids of a ``.tiktoken`` rank file, which is read where the driver runs."""
    with open(path, "rb") as lines:
        return {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}


def encode_documents(documents: DataFrame, ranks: dict[bytes, int], text: str = "text") -> DataFrame:
    """``documents`` with ``ids`` and with ``decoded``, the text read back from the ids.

    ``ids`` holds four little-endian bytes for each token.  A null text has no
    ids and is read back as empty; repeated rows each get a result; other
    columns pass through.
    """
    shared = share(documents.sparkSession, Tokenizer(ranks))
    rest = documents.drop("ids", "decoded")

    def code(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokenizer = shared()
        tokenizer.prepare()
        for batch in batches:
            for at in range(0, len(batch), ROWS):
                part = batch.slice(at, ROWS)
                ids = [tokenizer.encode(value.as_py() or "") for value in part.column(text)]
                decoded = ["".join(tokenizer.decode(memoryview(row).cast("I"))) for row in ids]
                yield part.append_column("ids", pa.array(ids, pa.binary())).append_column("decoded", pa.array(decoded, pa.string()))

    schema = StructType([*rest.schema.fields, StructField("ids", BinaryType()), StructField("decoded", StringType())])
    return rest.mapInArrow(code, schema)
