"""BPE encoding of whole texts, long ones by tree concatenation.

A long text is cut into halves again and again, wherever the cuts fall, and
the parts are encoded in parallel.  Two neighbours are then joined by encoding
a window around their cut anew.  The window grows until one of its tokens on
each side is a token of that side too, at the same place.  From there on the
side's own tokens are right: BPE merges decide between neighbouring tokens
alone, so a sequence whose neighbours all come from proper encodings is the
encoding of the whole.  The joins form a tree of pairs.

Common texts are merged by a compiled encoder; those with characters that need
normalising, or with special tokens, go to the tokenizer library itself.
"""

from __future__ import annotations

import json
from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
import regex
import tiktoken
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from .byte_bpe import byte_alphabet
from .common import text_or_empty

# Texts with more characters are encoded in parts.
LEAF_CHARS = 1 << 15
# Characters on each side of a cut in the first window.
WINDOW_CHARS = 32
# Characters of text that a task encodes before it hands the results on.
SLICE_CHARS = 1 << 21
END = "</w>"
# Characters other than those that normalising leaves alone or only lower-cases: control characters, and
# all beyond the Latin letters but common punctuation.
UNUSUAL = regex.compile(r"[^\t\n\r -~\xa1-\u012f\u0131-\u024f\u2010-\u2027]")


class WordBpe:
    """Encodes texts with a tokenizer that drops white space and marks word ends."""

    _shared: dict[str, "WordBpe"] = {}

    def __init__(self, spec: str):
        self.library = Tokenizer.from_str(spec)
        self.library.no_truncation()
        self.library.no_padding()
        parts = json.loads(spec)
        self.special = tuple(t["content"] for t in parts["added_tokens"])
        vocab = parts["model"]["vocab"]
        alphabet = byte_alphabet()
        # A zero byte stands for the end of a word.
        ranks = {bytes(alphabet[c] for c in token.removesuffix(END)) + b"\0" * token.endswith(END): i
                 for token, i in vocab.items() if token not in self.special}
        self.merge = tiktoken.Encoding("words", pat_str=r"[^\x00]+\x00", mergeable_ranks=ranks, special_tokens={})
        split = next(p for p in parts["pre_tokenizer"]["pretokenizers"] if p["type"] == "Split")
        self.split = regex.compile(split["pattern"]["Regex"])
        named = vocab | {t["content"]: t["id"] for t in parts["added_tokens"]}
        self.tokens = [""] * (1 + max(named.values()))
        for token, i in named.items():
            self.tokens[i] = token
        self.widths = np.array([len(t.removesuffix(END)) for t in self.tokens])
        self.joins_with_space = parts["decoder"] is None

    @classmethod
    def shared(cls, spec: str) -> "WordBpe":
        """One instance for all tasks of a worker process."""
        if spec not in cls._shared:
            cls._shared = {spec: cls(spec)}
        return cls._shared[spec]

    def encode(self, text: str) -> np.ndarray:
        """The ids of a text."""
        flat = text.replace("\n", " ")
        bare = flat.replace(" ", "").replace(",", "").replace(".", "")
        if any(s in text for s in self.special) or UNUSUAL.search(bare):
            return np.array(self.library.encode(text, add_special_tokens=False).ids, np.uint32)
        if bare.isalpha() and not any(run in flat for run in ("..", ",,", ".,", ",.")):
            # Words, commas and full stops: every one of them ends where the next or a space begins.
            marked = flat.lower().replace(",", "\0,").replace(".", "\0.").replace(" ", "\0") + "\0"
            marked = marked.replace(",", ",\0").replace(".", ".\0")
        else:
            marked = "\0".join(self.split.findall(text.lower())) + "\0"
        return self.merge.encode_to_numpy(marked)

    def decode(self, ids: np.ndarray) -> str:
        if self.joins_with_space:
            return " ".join(map(self.tokens.__getitem__, ids.tolist()))
        return self.library.decode(ids.tolist(), skip_special_tokens=False)


def _edge(text: str, at: int, step: int) -> int:
    """The nearest place from ``at`` on where an ASCII character starts, which no mark can join to the one before."""
    while 0 < at < len(text) and text[at] >= "\x80":
        at += step
    return max(0, min(at, len(text)))


def join_encodings(left: tuple[str, np.ndarray], right: tuple[str, np.ndarray],
                   encode: Callable[[str], np.ndarray], widths: np.ndarray) -> tuple[str, np.ndarray]:
    """The text and ids of two neighbouring parts as one."""
    (a, a_ids), (b, b_ids), reach = left, right, WINDOW_CHARS
    while True:
        start, end = _edge(a, len(a) - reach, -1), _edge(b, reach, 1)
        window = encode(a[start:] + b[:end])
        if start == 0 and end == len(b):
            return a + b, window
        # Tokens of each side that lie in the window; widths leave out white space, as tokens do.
        inside_a, inside_b = widths[encode(a[start:])].sum(), widths[encode(b[:end])].sum()
        from_end = np.cumsum(widths[a_ids[::-1][: 8 * reach + 64]])
        tail = int(np.searchsorted(from_end, inside_a, side="right"))
        gap = int(inside_a - (from_end[tail - 1] if tail else 0))
        head = int(np.searchsorted(np.cumsum(widths[b_ids[: 8 * reach + 64]]), inside_b, side="right"))
        gap_b = int(inside_b - widths[b_ids[:head]].sum())
        met_a = (0, 0) if start == 0 else _match(a_ids[len(a_ids) - tail :], window, widths, gap)
        met_b = (0, 0) if end == len(b) else _match(b_ids[:head][::-1], window[::-1], widths, gap_b)
        if met_a and met_b and met_a[1] + met_b[1] < len(window):
            kept_a = a_ids[: len(a_ids) - tail + met_a[0]] if start else a_ids[:0]
            kept_b = b_ids[head - met_b[0] :] if end < len(b) else b_ids[:0]
            return a + b, np.concatenate([kept_a, window[met_a[1] : len(window) - met_b[1]], kept_b])
        reach *= 2


def _match(own: np.ndarray, window: np.ndarray, widths: np.ndarray, gap: int) -> tuple[int, int] | None:
    """Where the side's tokens, which start ``gap`` characters into the window, first meet the window's."""
    at = {gap + int(p): (i, int(t)) for i, (p, t) in enumerate(zip(np.cumsum(widths[own]) - widths[own], own))}
    for j, (p, token) in enumerate(zip((np.cumsum(widths[window]) - widths[window]).tolist(), window.tolist())):
        if j and p in at and at[p][1] == token:
            return at[p][0], j
    return None


def join_all(parts: list[tuple[str, np.ndarray]], encode: Callable[[str], np.ndarray],
             widths: np.ndarray) -> np.ndarray:
    """The ids of a text from those of its parts, joined in pairs, then pairs of pairs."""
    while len(parts) > 1:
        pairs = [join_encodings(a, b, encode, widths) for a, b in zip(parts[::2], parts[1::2])]
        parts = pairs + parts[2 * len(pairs) :]
    return parts[0][1]


def encode_documents(docs: DataFrame, tokenizer_path: str, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """``doc_id``, ``ids`` (the tokens of each whole text without added ones) and ``decoded``, the text of these ids.

    One row for each row of ``docs``, also where ids repeat or are null; null
    texts count as empty; an empty table gives an empty result.  Texts are
    encoded and decoded in one pass and handed on a few at a time, so what a
    task holds does not grow with its number of texts."""
    with open(tokenizer_path, encoding="utf-8") as file:
        shared = docs.sparkSession.sparkContext.broadcast(file.read())
    kind = docs.schema[doc_id].dataType.simpleString()

    def whole(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        bpe = WordBpe.shared(shared.value)
        for batch in batches:
            rows, size = [], 0
            for own, content in zip(batch["doc_id"], batch["text"]):
                ids = bpe.encode(content)
                rows.append((own, ids.astype(np.int32), bpe.decode(ids)))
                size += len(content)
                if size > SLICE_CHARS:
                    yield pd.DataFrame(rows, columns=["doc_id", "ids", "decoded"])
                    rows, size = [], 0
            if rows:
                yield pd.DataFrame(rows, columns=["doc_id", "ids", "decoded"])

    @F.pandas_udf("array<int>")
    def encode(texts: pd.Series) -> pd.Series:
        bpe = WordBpe.shared(shared.value)
        return pd.Series([bpe.encode(t).astype(np.int32) for t in texts], dtype=object)

    def join(parts: pd.DataFrame) -> pd.DataFrame:
        bpe, copies = WordBpe.shared(shared.value), int((parts["part"] == 0).sum())
        parts = parts.drop_duplicates("part").sort_values("part")
        pairs = [(t, np.asarray(i, "<u4")) for t, i in zip(parts["text"], parts["ids"])]
        ids = join_all(pairs, bpe.encode, bpe.widths)
        return pd.DataFrame({"doc_id": [parts["doc_id"].iloc[0]] * copies, "ids": [ids.astype(np.int32)] * copies,
                             "decoded": bpe.decode(ids)})

    rows = docs.select(F.col(doc_id).alias("doc_id"), text_or_empty(text).alias("text"))
    result = f"doc_id {kind}, ids array<int>, decoded string"
    short = rows.where(F.length("text") <= LEAF_CHARS).mapInPandas(whole, result)
    # Halving until no part is longer than a leaf gives a power of two of equal parts.
    leaves = F.pow(F.lit(2), F.ceil(F.log2(F.length("text") / LEAF_CHARS))).cast("int")
    size = F.ceil(F.length("text") / F.col("leaves")).cast("int")
    parts = (rows.where(F.length("text") > LEAF_CHARS).withColumn("leaves", leaves).withColumn("size", size)
             .select("doc_id", F.xxhash64("text").alias("whole"), "text", "size",
                     F.explode(F.sequence(F.lit(0), F.col("leaves") - 1)).alias("part"))
             .select("doc_id", "whole", "part", F.substring("text", F.col("part") * F.col("size") + 1, F.col("size"))
                     .alias("text"))
             .repartition("doc_id", "part").withColumn("ids", encode("text")))
    return short.union(parts.groupBy("doc_id", "whole").applyInPandas(join, result))
