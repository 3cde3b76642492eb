"""SentencePiece encoding and decoding of whole documents.

``PieceCodec`` reproduces a merge-type SentencePiece model without running its
merge queue over the text.  An encoding is right exactly when every two
adjacent pieces are ones that merging leaves apart, so the encoder walks the
text with the longest vocabulary match at each position, checks the seam with
the piece before it, and backs up when no match fits.  Positions that turned
out to be dead ends are kept in a bitfield and never tried twice, which keeps
the walk linear.
"""

from __future__ import annotations

import hashlib
import re
import struct
from functools import lru_cache

import ahocorasick
import numpy as np
import pyarrow as pa
import sentencepiece
from pyspark.sql import DataFrame, SparkSession

from lakeloom.llm.common import read_table, tokenizer_file

MODEL = "piece_bpe_32k.model"
SPACE = "▁"
_NEVER = 1 << 60
_BAD_BYTE = re.compile("[\udc80-\udcff]")


def _utf8(raw: bytearray) -> str:
    """Text of ``raw``, with one replacement character for each byte that is not UTF-8."""
    return _BAD_BYTE.sub("\ufffd", raw.decode("utf-8", "surrogateescape"))


class PieceCodec:
    """Encoder and decoder of one merge-type model with byte fallback.

    The model must use the identity normaliser with a leading space mark, and
    its merged pieces must rank after the pieces they are made of.
    """

    #: Words remembered per process; the memory is emptied when it is full.
    MAX_WORDS = 1_000_000
    MAX_SEAMS = 2_000_000
    #: Longer words are encoded each time, so one odd text cannot fill the memory.
    MAX_WORD_CHARS = 48

    def __init__(self, model_file: str):
        model = sentencepiece.SentencePieceProcessor(model_file=model_file)
        if model.normalize(" a  ﬁ\n") != f"{SPACE}{SPACE}a{SPACE}{SPACE}ﬁ\n":
            raise ValueError(f"{model_file}: only models without text normalisation are supported")
        size = model.get_piece_size()
        self.bos, self.eos = model.bos_id(), model.eos_id()
        self.text = [model.id_to_piece(i) for i in range(size)]
        self.byte_ids = [0] * 256
        self.byte_of: dict[int, int] = {}
        self.silent: set[int] = set()
        self.ids: dict[str, int] = {}
        for i, piece in enumerate(self.text):
            if model.is_byte(i):
                self.byte_of[i] = int(piece[3:5], 16)
                self.byte_ids[self.byte_of[i]] = i
            elif model.is_unknown(i):
                self.text[i] = " \u2047 "  # how the model's own decoder shows an unknown piece
            elif model.is_control(i):
                self.silent.add(i)
            elif not model.is_unused(i):
                self.ids[piece] = i
        # merge order: the best score merges first
        self.order = [-model.get_score(i) for i in range(size)]
        self._build()
        self._words: dict[str, bytes] = {}
        self._seams: dict[int, bool] = {}

    def _build(self) -> None:
        self.halves: dict[int, tuple[int, int]] = {}
        whole = {}
        for piece, i in self.ids.items():
            if len(piece) == 1 or self._merge(piece, i):
                whole[piece] = i
        self.length = [len(t) for t in self.text]
        self.shorter: dict[int, int | None] = {}
        self.matcher = ahocorasick.Automaton()
        for piece, i in whole.items():
            self.matcher.add_word(piece, (len(piece), i))
            cut = len(piece) - 1
            while cut and piece[:cut] not in whole:
                cut -= 1
            self.shorter[i] = whole[piece[:cut]] if cut else None
        self.matcher.make_automaton()
        self.alphabet = frozenset(p for p in whole if len(p) == 1)
        self.unknown_char = re.compile("([^" + "".join(map(re.escape, self.alphabet)) + "])")
        # no piece continues past a word end, so words can be encoded one by one
        if any(SPACE in p.lstrip(SPACE) for p in whole):
            raise ValueError("pieces that span several words are not supported")

    def _merge(self, piece: str, wanted: int) -> bool:
        """Merge the characters of ``piece``; note the two halves of its last merge."""
        parts = list(piece)
        while len(parts) > 1:
            best, at = None, -1
            for k in range(len(parts) - 1):
                i = self.ids.get(parts[k] + parts[k + 1])
                if i is not None and (best is None or self.order[i] < self.order[best]):
                    best, at = i, k
            if best is None:
                return False
            if best == wanted:
                self.halves[wanted] = (self.ids[parts[at]], self.ids[parts[at + 1]])
            parts[at : at + 2] = [parts[at] + parts[at + 1]]
        return True

    def _edge(self, piece: int, side: int) -> list[tuple[str, float]]:
        """The symbols that stood at one edge of ``piece`` while it was merged, and until when."""
        until, edge = _NEVER, []
        while True:
            edge.append((self.text[piece], until))
            if piece not in self.halves:
                return edge
            until = self.order[piece]
            piece = self.halves[piece][side]

    def fits(self, left: int, right: int) -> bool:
        """Whether merging leaves the two pieces apart when they are neighbours.

        Replays the merges along the seam: a symbol at the end of ``left`` and
        one at the start of ``right`` would join if their own merge comes
        before either is taken into its piece.  Equal merges go from the left.
        """
        key = left * len(self.text) + right
        found = self._seams.get(key)
        if found is None:
            starts = self._edge(right, 0)
            found = True
            for a, a_until in self._edge(left, 1):
                for b, b_until in starts:
                    joint = self.ids.get(a + b)
                    if joint is not None and self.order[joint] < a_until and self.order[joint] <= b_until:
                        found = False
            if len(self._seams) >= self.MAX_SEAMS:
                self._seams.clear()
            self._seams[key] = found
        return found

    def _walk(self, span: str) -> list[int]:
        """Piece ids of a span that holds only characters of the vocabulary."""
        size = len(span)
        longest = [0] * size
        for end, (length, piece) in self.matcher.iter(span):
            longest[end - length + 1] = piece  # ends only grow, so the longest match stays
        dead = bytearray(size // 8 + 1)
        out: list[int] = []
        lengths, shorter, seams, count = self.length, self.shorter, self._seams, len(self.text)
        at, piece = 0, longest[0] if size else None
        while at < size:
            while piece is not None:
                end = at + lengths[piece]
                if not dead[end >> 3] >> (end & 7) & 1:
                    if not out:
                        break
                    fits = seams.get(out[-1] * count + piece)
                    if fits or (fits is None and self.fits(out[-1], piece)):
                        break
                piece = shorter[piece]
            if piece is None:
                dead[at >> 3] |= 1 << (at & 7)
                last = out.pop()
                at -= self.length[last]
                piece = self.shorter[last]
            else:
                out.append(piece)
                at = end
                piece = longest[at] if at < size else None
        return out

    def _word(self, word: str) -> bytes:
        found = self._words.get(word)
        if found is not None:
            return found
        if self.alphabet.issuperset(word):
            ids = self._walk(word)
        else:
            ids = []
            for k, part in enumerate(self.unknown_char.split(word)):
                if k % 2:
                    ids.extend(self.byte_ids[b] for b in part.encode())
                elif part:
                    ids.extend(self._walk(part))
        packed = struct.pack(f"<{len(ids)}I", *ids)
        if len(word) <= self.MAX_WORD_CHARS:
            if len(self._words) >= self.MAX_WORDS:
                self._words.clear()
            self._words[word] = packed
        return packed

    _UNITS = re.compile(f"{SPACE}*[^{SPACE}\n]+|{SPACE}+|\n")

    def encode_packed(self, text: str) -> bytes:
        """Ids of ``text`` with begin and end ids, as little-endian unsigned 32-bit integers."""
        body = b""
        if text:
            units = self._UNITS.findall(SPACE + text.replace(" ", SPACE))
            known = self._words
            body = b"".join([known.get(u) or self._word(u) for u in units])
        return self.bos.to_bytes(4, "little") + body + self.eos.to_bytes(4, "little")

    def encode(self, text: str) -> list[int]:
        return np.frombuffer(self.encode_packed(text), dtype="<u4").tolist()

    def decode(self, ids: list[int]) -> str:
        """Text of ``ids``: control ids are silent, runs of byte pieces are read as UTF-8."""
        if self.byte_of.keys().isdisjoint(ids):
            out = "".join([self.text[i] for i in ids if i not in self.silent])
        else:
            parts: list[str] = []
            raw = bytearray()
            for i in ids:
                if i in self.byte_of:
                    raw.append(self.byte_of[i])
                    continue
                if raw:
                    parts.append(_utf8(raw))
                    raw.clear()
                if i not in self.silent:
                    parts.append(self.text[i])
            parts.append(_utf8(raw))
            out = "".join(parts)
        return out.removeprefix(SPACE).replace(SPACE, " ")


@lru_cache(maxsize=2)
def codec(model_file: str) -> PieceCodec:
    """The codec of a model file, built once per process."""
    return PieceCodec(model_file)


def encode_documents(
    docs: DataFrame,
    model_file: str,
    id_col: str = "doc_id",
    text_col: str = "text",
    keep: tuple[str, ...] = ("ids", "decoded"),
) -> DataFrame:
    """Piece ids and round-trip text of every document.

    Returns the id column, ``n_tokens`` (all ids, begin and end included),
    ``ids_sha256`` (of the ids as little-endian unsigned 32-bit integers),
    ``decoded_sha256`` (of the decoded text in UTF-8) and, as named in
    ``keep``, the ``ids`` (array) and the ``decoded`` text themselves.

    A NULL text counts as empty and has only the begin and end ids.  Repeated
    rows are encoded each; ids may be NULL; an empty table gives an empty one.
    """
    kind = docs.schema[id_col].dataType.simpleString()
    extra = {"ids": "ids array<int>", "decoded": "decoded string"}
    schema = ", ".join(
        [f"`{id_col}` {kind}", "n_tokens long", "ids_sha256 string", "decoded_sha256 string", *(extra[k] for k in keep)]
    )

    def encode(batches):
        pieces = codec(model_file)
        for batch in batches:
            columns: dict[str, list] = {"n": [], "i": [], "d": [], "ids": [], "decoded": []}
            for text in batch.column(1):
                packed = pieces.encode_packed(text.as_py() or "")
                ids = np.frombuffer(packed, dtype="<u4")
                decoded = pieces.decode(ids.tolist())
                columns["n"].append(len(ids))
                columns["i"].append(hashlib.sha256(packed).hexdigest())
                columns["d"].append(hashlib.sha256(decoded.encode()).hexdigest())
                if "ids" in keep:
                    columns["ids"].append(ids.astype(np.int32))
                if "decoded" in keep:
                    columns["decoded"].append(decoded)
            arrays = [batch.column(0), pa.array(columns["n"], pa.int64()), pa.array(columns["i"], pa.string()),
                      pa.array(columns["d"], pa.string())]
            arrays += [pa.array(columns[k], pa.list_(pa.int32()) if k == "ids" else pa.string()) for k in keep]
            yield pa.RecordBatch.from_arrays(arrays, [id_col, "n_tokens", "ids_sha256", "decoded_sha256", *keep])

    return docs.select(id_col, text_col).mapInArrow(encode, schema)


def document_pieces(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Token count and digests of ids and decoded text for every document."""
    return encode_documents(read_table(spark, tables_dir, "documents"), tokenizer_file(MODEL), keep=())
