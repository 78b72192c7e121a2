"""Alignment of two tokenizers' tokens by the bytes that they cover.

Where a token of both tokenizers ends at the same byte, the text is cut; the
tokens between two cuts are a group.  A stretch of tokens from anywhere in a
text becomes a fragment: the tokens up to its first cut, the closed groups, and
the tokens after its last cut.  Joining two neighbouring fragments aligns only
the open tokens between them and gives a fragment again, whichever way the
joins are bracketed.  So very long texts are encoded in parts on many tasks,
whose fragments are joined as a tree.

The two tokenizers need not start a part at the same byte.  Each starts at the
next place where its own tokens surely end, so parts have the tokens of the
whole text, and what is open between them is left to the join.
"""

from __future__ import annotations

import json
import pickle
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import regex
import sentencepiece
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..operators.joins import lookup_join, row_count_at_most
from ..session import materialize
from .byte_bpe import ByteBpe, byte_alphabet

# Texts with more characters are encoded in parts of about this size.
PART_CHARS = 1 << 16
# Fragments joined by one task in each round, and id pairs (16 bytes) up to which their counts are broadcast.
FAN = 8
BROADCAST_MAX_PAIRS = 1_000_000
SPACE = "▁"
# A run of letters always ends a token of the byte-level tokenizer.
LETTERS_END = regex.compile(r"(?<=\p{L})(?=\P{L})")


@dataclass
class Tokens:
    """Ids of tokens and the bytes of the whole text up to the end of each."""

    ids: np.ndarray
    ends: np.ndarray

    def __add__(self, other: Tokens) -> Tokens:
        return Tokens(np.concatenate([self.ids, other.ids]), np.concatenate([self.ends, other.ends]))

    def __getitem__(self, part: slice) -> Tokens:
        return Tokens(self.ids[part], self.ends[part])


@dataclass
class Fragment:
    """Both tokenizers' tokens up to the first cut (all without a cut), the groups up to the last one, and the rest.

    ``groups`` is their text, each group followed by ``;``, and None without a
    cut; ``links`` has the ids of the tokens that end at each cut but those of ``head``."""

    head: tuple[Tokens, Tokens]
    groups: str | None
    links: np.ndarray
    tail: tuple[Tokens, Tokens]

    def __add__(self, other: Fragment) -> Fragment:
        if self.groups is None:
            between = align(self.head[0] + other.head[0], self.head[1] + other.head[1])
            if other.groups is None:
                return between
            return Fragment(between.head, between.groups + other.groups, np.concatenate([between.links, other.links]), other.tail)
        between = align(self.tail[0] + other.head[0], self.tail[1] + other.head[1])
        if between.groups is None:
            return Fragment(self.head, self.groups, self.links, between.head)
        groups = self.groups + _group_text(*between.head) + between.groups
        links = [self.links, _link(*between.head), between.links]
        if other.groups is None:
            return Fragment(self.head, groups, np.concatenate(links), between.tail)
        return Fragment(self.head, groups + other.groups, np.concatenate([*links, other.links]), other.tail)

    def whole(self) -> tuple[str, np.ndarray]:
        """The text of all groups and all links, for the fragment of a whole text."""
        if self.groups is None:
            return "", self.links
        return (_group_text(*self.head) + self.groups)[:-1], np.concatenate([_link(*self.head), self.links])


NO_TOKENS = Tokens(np.zeros(0, np.int64), np.zeros(0, np.int64))


def _group_text(a: Tokens, b: Tokens) -> str:
    return ",".join(map(str, a.ids.tolist())) + "|" + ",".join(map(str, b.ids.tolist())) + ";"


def _link(a: Tokens, b: Tokens) -> np.ndarray:
    return a.ids[-1:] << 32 | b.ids[-1:]


class _Texts(dict):
    """Each id with the sign after it, numbered ``4 * id + sign``."""

    def __missing__(self, key: int) -> str:
        self[key] = f"{key >> 2}{',|,;'[key & 3]}"
        return self[key]


_TEXTS = _Texts()


def align(a: Tokens, b: Tokens) -> Fragment:
    """The fragment of a stretch of both tokenizers' tokens."""
    _, cut_a, cut_b = np.intersect1d(a.ends, b.ends, assume_unique=True, return_indices=True)
    if not len(cut_a):
        return Fragment((a, b), None, np.zeros(0, np.int64), (NO_TOKENS, NO_TOKENS))
    first_a, first_b, last_a, last_b = cut_a[0] + 1, cut_b[0] + 1, cut_a[-1] + 1, cut_b[-1] + 1
    # Each group lists its tokens of ``a``, then those of ``b``: a token moves back by the other's tokens before it.
    sizes_a, sizes_b = np.diff(cut_a), np.diff(cut_b)
    place_a = np.arange(last_a - first_a) + np.repeat(cut_b[:-1] - cut_b[0], sizes_a)
    place_b = np.arange(last_b - first_b) + np.repeat(cut_a[1:] - cut_a[0], sizes_b)
    sign_a, sign_b = np.zeros(len(place_a), np.int64), np.full(len(place_b), 2)
    sign_a[np.cumsum(sizes_a) - 1], sign_b[np.cumsum(sizes_b) - 1] = 1, 3
    listed = np.zeros(len(place_a) + len(place_b), np.int64)
    listed[place_a] = 4 * a.ids[first_a:last_a] + sign_a
    listed[place_b] = 4 * b.ids[first_b:last_b] + sign_b
    return Fragment((a[:first_a], b[:first_b]), "".join(map(_TEXTS.__getitem__, listed.tolist())),
                    a.ids[cut_a[1:]] << 32 | b.ids[cut_b[1:]], (a[last_a:], b[last_b:]))


class TokenizerPair:
    """A byte-level tokenizer and a sentence-piece one that both see the text after a space."""

    _last: tuple[tuple[str, bytes], TokenizerPair] | None = None

    def __init__(self, byte_spec: str, piece_model: bytes):
        spec = json.loads(byte_spec)
        self.bytes = ByteBpe.shared(spec).bpe
        alphabet = byte_alphabet()
        self.byte_tokens = self._table({i: bytes(alphabet[c] for c in token) for token, i in spec["model"]["vocab"].items()
                                        if all(c in alphabet for c in token)})
        self.pieces = sentencepiece.SentencePieceProcessor(model_proto=piece_model)
        names = [self.pieces.id_to_piece(i) for i in range(self.pieces.get_piece_size())]
        self.piece_tokens = self._table({
            i: bytes([int(name[3:5], 16)]) if self.pieces.is_byte(i) else name.replace(SPACE, " ").encode()
            for i, name in enumerate(names)})
        self.neighbours = {pair for name in names for pair in zip(name, name[1:])}

    @staticmethod
    def _table(tokens: dict[int, bytes]) -> tuple[list[bytes], np.ndarray]:
        listed = [tokens.get(i, b"") for i in range(1 + max(tokens))]
        return listed, np.array([len(t) for t in listed], np.int64)

    @classmethod
    def shared(cls, files: tuple[str, bytes]) -> TokenizerPair:
        """One instance for all tasks of a worker process."""
        if cls._last is None or cls._last[0] != files:
            cls._last = (files, cls(*files))
        return cls._last[1]

    def parts(self, text: str, size: int = PART_CHARS) -> Iterator[tuple[str, int, str, int]]:
        """The text after a space, cut for each tokenizer, with the byte that each part starts at."""
        whole, cuts = " " + text, [(0, 0)]
        for near in range(size, len(whole) - size // 2, size):
            found = LETTERS_END.search(whole, max(near, cuts[-1][0]))
            cuts.append((found.start() if found else len(whole), self._piece_cut(whole, max(near, cuts[-1][1]))))
        cuts.append((len(whole), len(whole)))
        starts = [0, 0]
        for (a, b), (a_end, b_end) in zip(cuts, cuts[1:]):
            for_bytes, for_pieces = whole[a:a_end], whole[b:b_end]
            yield for_bytes, starts[0], for_pieces, starts[1]
            starts = [starts[0] + len(for_bytes.encode()), starts[1] + len(for_pieces.encode())]

    def _piece_cut(self, text: str, at: int) -> int:
        """The next place that no piece can span; there it makes no difference that encoding adds a space."""
        known = lambda x, y: (x.replace(" ", SPACE), y.replace(" ", SPACE)) in self.neighbours
        while at < len(text) and (known(text[at - 1], text[at]) or (text[at] != " " and known(" ", text[at]))):
            at += 1
        return at

    def encode(self, for_bytes: str, start_a: int, for_pieces: str, start_b: int) -> tuple[int, int, Fragment | None]:
        """Both numbers of tokens and the fragment of one part, None if the tokens don't have the bytes of the text."""
        a = np.array(self.bytes.encode_ordinary(for_bytes), np.int64)
        led = for_pieces.startswith(" ")
        b = np.array(self.pieces.encode(for_pieces[led:], num_threads=1) if for_pieces else [], np.int64)
        if for_pieces == " ":
            b = np.array([self.pieces.piece_to_id(SPACE)], np.int64)
        elif for_pieces and not led:
            b = b[1:]  # the added space, which stands alone here
        for ids, (tokens, _), want in ((a, self.byte_tokens, for_bytes), (b, self.piece_tokens, for_pieces)):
            if b"".join(map(tokens.__getitem__, ids.tolist())) != want.encode():
                return 0, 0, None
        return len(a), len(b), align(Tokens(a, start_a + np.cumsum(self.byte_tokens[1][a])), Tokens(b, start_b + np.cumsum(self.piece_tokens[1][b])))


def _result(n_a: int, n_b: int, fragment: Fragment | None) -> tuple[int, int, str, np.ndarray, np.ndarray]:
    """The row of a whole text: both numbers of tokens, the groups, the distinct pairs of linked ids and their numbers."""
    if fragment is None:
        return 0, 0, "", NO_TOKENS.ids, NO_TOKENS.ids
    groups, links = fragment.whole()
    return n_a, n_b, groups, *np.unique(links, return_counts=True)


RESULT = "n_a long, n_b long, groups string, pairs array<long>, pair_n array<long>"
PART = "row long, part int, n_a long, n_b long, fragment binary"


def _as_frame(names: str, rows: list[tuple], **more: list) -> pd.DataFrame:
    return pd.DataFrame(more | dict(zip([f.split()[0] for f in names.split(", ")], zip(*rows))))


def align_documents(docs: DataFrame, byte_tokenizer: str, piece_model: str, doc_id: str = "doc_id",
                    text: str = "text") -> DataFrame:
    """Both tokenizers' tokens of each text, grouped where tokens of both end.

    Returns one row for each row of ``docs``, also where ids repeat: ``doc_id``, the
    numbers of tokens ``n_a`` and ``n_b``, ``groups`` as ``a1,a2|b1;a3|b2`` in
    ids, and the distinct linked ids (``a << 32 | b``, the tokens that end
    together) in ``pairs`` with their numbers in ``pair_n``.  Texts that are
    null, empty, or changed by one of the tokenizers have no tokens.  An empty
    table gives an empty result."""
    with open(byte_tokenizer, encoding="utf-8") as spec, open(piece_model, "rb") as model:
        shared = docs.sparkSession.sparkContext.broadcast((spec.read(), model.read()))
    kind = docs.schema[doc_id].dataType.simpleString()
    rows = docs.select(F.col(doc_id).alias("doc_id"), F.coalesce(F.col(text), F.lit("")).alias("text"))

    def whole(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        pair = TokenizerPair.shared(shared.value)
        for batch in batches:
            ids, found, size = [], [], 0
            for own, content in zip(batch["doc_id"], batch["text"]):
                ids.append(own)
                found.append(_result(*pair.encode(" " + content, 0, " " + content, 0)) if content else _result(0, 0, None))
                size += len(content)
                if size > PART_CHARS * 16:
                    yield _as_frame(RESULT, found, doc_id=ids)
                    ids, found, size = [], [], 0
            if found:
                yield _as_frame(RESULT, found, doc_id=ids)

    def cut(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        pair = TokenizerPair.shared(shared.value)
        for batch in batches:
            for row, content in zip(batch["row"], batch["text"]):
                yield _as_frame("a string, a_at long, b string, b_at long", list(pair.parts(content))).rename_axis("part").reset_index().assign(row=row)

    def encode(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        pair = TokenizerPair.shared(shared.value)
        for batch in batches:
            for row, part, *spans in zip(*[batch[c] for c in ("row", "part", "a", "a_at", "b", "b_at")]):
                yield _as_frame(PART, [(row, part, *_stored(*pair.encode(*spans)))])

    def join(parts: pd.DataFrame) -> pd.DataFrame:
        parts, fragment = parts.sort_values("part"), None
        if parts["fragment"].notna().all():
            fragment, *others = map(pickle.loads, parts["fragment"])
            for other in others:
                fragment = fragment + other
        joined = _stored(parts["n_a"].sum(), parts["n_b"].sum(), fragment)
        return _as_frame(PART, [(parts["row"].iloc[0], parts["part"].iloc[0] // FAN, *joined)])

    def finish(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for row, n_a, n_b, fragment in zip(*[batch[c] for c in ("row", "n_a", "n_b", "fragment")]):
                yield _as_frame(RESULT, [_result(n_a, n_b, None if fragment is None else pickle.loads(fragment))], row=[row])

    short = rows.where(F.length("text") <= PART_CHARS).mapInPandas(whole, f"doc_id {kind}, {RESULT}")
    long = materialize(rows.where(F.length("text") > PART_CHARS).withColumn("row", F.monotonically_increasing_id()), "long_texts")
    if long.isEmpty():
        return short
    parts = materialize(long.select("row", "text").mapInPandas(cut, "row long, part int, a string, a_at long, b string, b_at long"), "parts")
    most = parts.agg(F.max("part")).first()[0] + 1
    found = parts.repartition("row", "part").mapInPandas(encode, PART)
    while most > 1:
        found = found.groupBy("row", F.floor(F.col("part") / FAN)).applyInPandas(join, PART)
        most = -(-most // FAN)
    joined = found.mapInPandas(finish, f"row long, {RESULT}")
    return short.union(long.select("row", "doc_id").join(joined, "row").drop("row"))


def _stored(n_a: int, n_b: int, fragment: Fragment | None) -> tuple[int, int, bytes | None]:
    return n_a, n_b, None if fragment is None else pickle.dumps(fragment)


def with_link_counts(aligned: DataFrame) -> DataFrame:
    """``aligned`` with sums over each row's links in place of ``pairs`` and ``pair_n``.

    ``n_links`` is their number, ``count_sum`` adds up how often each link's
    pair of ids is linked in all rows, and ``n_best`` counts the links whose
    pair is the most frequent one of its second id, ties included."""
    rows = materialize(aligned.withColumn("_row", F.monotonically_increasing_id()), "aligned")
    links = rows.select("_row", F.explode(F.arrays_zip("pairs", "pair_n")).alias("link")).select(
        "_row", F.col("link.pairs").alias("pair"), F.col("link.pair_n").alias("n"))
    second = F.col("pair").bitwiseAND(F.lit((1 << 32) - 1)).alias("second")
    counts = materialize(links.groupBy("pair").agg(F.sum("n").alias("total")), "pair_counts")
    highest = counts.groupBy(second).agg(F.max("total").alias("highest"))
    counts = materialize(counts.select("pair", "total", second).join(highest, "second").select(
        "pair", "total", (F.col("total") == F.col("highest")).alias("best")), "best_pairs")
    known = lookup_join(links, counts, "pair", small=row_count_at_most(counts, BROADCAST_MAX_PAIRS), hot_from=links.select("pair"))
    sums = known.groupBy("_row").agg(F.sum("n").alias("n_links"), F.sum(F.when(F.col("best"), F.col("n")).otherwise(0)).alias("n_best"),
                                     F.sum(F.col("n") * F.col("total")).alias("count_sum"))
    return rows.drop("pairs", "pair_n").join(sums, "_row", "left").drop("_row").fillna(0, ["n_links", "n_best", "count_sum"])
