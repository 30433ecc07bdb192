"""Byte-level BPE encoding and decoding with DuckDB inside Spark tasks.

A task splits its texts into words by the tokenizer's pattern. Words not met before are laid
out as one row per byte token and position, and a recursive query merges them: each pass joins
neighbouring tokens with the table of merges, contracts the leftmost pair of the lowest rank
in every word, and ends when no word has a pair left. The task keeps what it found for later
texts. Decoding joins the ids with the vocabulary and aggregates each text's letters in order.

A word longer than ``LONG_WORD`` bytes is first cut between bytes that stand side by side in
no token, which no merge can cross. A part that is still longer has a recursive query of its own,
whose passes contract all places of the lowest-ranked pair as far as that equals one contraction
after the other, so a run of a million equal letters takes a few passes.
"""

from __future__ import annotations

import base64
import os
from collections.abc import Callable, Iterator
from functools import partial
from itertools import chain

import duckdb
import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame, SparkSession

from cohortlab.llm.text import add_columns, documents

#: The split pattern that belongs to the rank files.
PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
RANK_FILE = "byte_bpe_50k.tiktoken"
LONG_WORD = 400
#: Words that a task remembers before it forgets those it met least recently.
REMEMBERED = 250_000
LEARNED_AT_ONCE = 25_000
#: Characters encoded and ids decoded at once, which bounds memory whatever a text's length.
SECTION = 4 << 20
DECODED_AT_ONCE = 1 << 20

# ``id`` numbers the bytes of all words in order; ``word`` tells where a word ends. A pair is
# known by its left token's row, ``rank`` is what the pair merges into. A word without a pair
# left comes out once more, marked ``done``.
MERGE_SQL = """
WITH RECURSIVE state(word, id, tok, rank, done) AS (
  SELECT s.word, s.id, s.tok, m.merged, false
  FROM (SELECT *, if(lead(word) OVER w = word, lead(tok) OVER w, NULL) AS nxt FROM symbols WINDOW w AS (ORDER BY id)) s
  LEFT JOIN merges m ON m.lft = s.tok AND m.rgt = s.nxt
  UNION ALL
  SELECT k.word, k.id, k.tok, m.merged, k.best IS NULL
  FROM (
    SELECT word, id, best, if(id = best, rank, tok) AS tok, best IS NOT NULL AND lag(id) OVER w IS NOT DISTINCT FROM best AS gone,
      CASE WHEN id = best THEN if(lead(word, 2) OVER w = word, lead(tok, 2) OVER w, NULL)
           WHEN lead(word) OVER w <> word THEN NULL
           WHEN lead(id) OVER w = best THEN lead(rank) OVER w
           ELSE lead(tok) OVER w END AS nxt
    FROM (
      SELECT s.*, b.best & 4294967295 AS best
      FROM state s
      LEFT JOIN (SELECT word, min((rank::BIGINT << 32) | id) AS best FROM state WHERE rank IS NOT NULL GROUP BY word) b USING (word)
      WHERE NOT s.done
    ) WINDOW w AS (ORDER BY id)
  ) k
  LEFT JOIN merges m ON m.lft = k.tok AND m.rgt = k.nxt
  WHERE NOT k.gone
)
SELECT word, id, tok FROM state WHERE done ORDER BY id
"""

# The same for long parts, all places of a part's lowest-ranked pair in one pass: ``take`` marks
# them, every second one where they overlap. Contracting a place can make a pair of lower rank with
# a neighbour, which would come first; the pass then ends there (``final``) and goes no further.
# Rows are kept by ``id``, so a pass replaces those of the last; a contracted token's row is null.
LONG_MERGE_SQL = """
WITH RECURSIVE state(word, id, tok) USING KEY (id) AS (
  SELECT word, id, tok FROM long_parts
  UNION ALL (
    WITH paired AS (
      SELECT s.word, s.id, s.tok, m.merged AS rank, min(m.merged) OVER (PARTITION BY s.word) AS best
      FROM (SELECT *, if(lead(word) OVER w = word, lead(tok) OVER w, NULL) AS nxt FROM state WHERE tok IS NOT NULL WINDOW w AS (ORDER BY id)) s
      LEFT JOIN merges m ON m.lft = s.tok AND m.rgt = s.nxt
    ), islands AS (
      SELECT *, coalesce(rank = best, false) AS candidate,
        row_number() OVER (ORDER BY id) - row_number() OVER (PARTITION BY word, coalesce(rank = best, false) ORDER BY id) AS island
      FROM paired WHERE best IS NOT NULL
    ), taken AS (
      SELECT *, candidate AND row_number() OVER (PARTITION BY word, candidate, island ORDER BY id) % 2 = 1 AS take FROM islands
    ), sided AS (
      SELECT *, CASE WHEN lag(word, 2) OVER w = word AND lag(take, 2) OVER w THEN best WHEN lag(word) OVER w = word THEN lag(tok) OVER w END AS before,
        if(lead(word, 2) OVER w = word, lead(tok, 2) OVER w, NULL) AS after
      FROM taken WINDOW w AS (ORDER BY id)
    ), ends AS (
      SELECT s.word, min(s.id) AS final
      FROM sided s LEFT JOIN merges l ON l.lft = s.before AND l.rgt = s.best LEFT JOIN merges r ON r.lft = s.best AND r.rgt = s.after
      WHERE s.take AND (l.merged < s.best OR r.merged < s.best) GROUP BY s.word
    ), contracted AS (
      SELECT s.word, s.id, s.tok, s.best, s.take AND s.id <= coalesce(e.final, s.id) AS hit FROM sided s LEFT JOIN ends e USING (word)
    )
    SELECT word, id, CASE WHEN hit THEN best WHEN lag(hit) OVER (ORDER BY id) THEN NULL ELSE tok END FROM contracted
  )
)
SELECT word, id, tok FROM state WHERE tok IS NOT NULL ORDER BY id
"""

# The connection has one thread and keeps the order of the subquery, so the aggregate meets a
# text's tokens in their places. Bytes are held as the first 256 code points.
SPELL_SQL = """
SELECT text, string_agg(letters, '') AS spelled
FROM (SELECT text, letters FROM ids JOIN vocabulary USING (id) ORDER BY place)
GROUP BY text
"""


def read_ranks(spark: SparkSession, path: str) -> dict[bytes, int]:
    """Tokens and their ranks from a rank file: base64 of the token, a space and its rank.

    ``path`` is a file of the calling machine or a URL that Spark reads. Either way all of it,
    one line per token, comes to the driver, which hands it to the executors.
    """
    if "://" in path:
        lines = [r.value for r in spark.read.text(path).collect()]
    else:
        with open(path) as f:
            lines = f.readlines()
    return {base64.b64decode(token): int(rank) for token, rank in (line.split() for line in lines if line.strip())}


def text_sections(text: str, size: int = SECTION) -> Iterator[str]:
    """A text in sections of about ``size`` characters that split into the same words.

    A section ends before a single space between two other characters, where a word always ends.
    """
    start = 0
    while len(text) - start > size:
        end = text.find(" ", start + size)
        while 0 < end < len(text) - 1 and (text[end - 1].isspace() or text[end + 1].isspace()):
            end = text.find(" ", end + 1)
        if not 0 < end < len(text) - 1:
            break
        yield text[start:end]
        start = end
    yield text[start:]


class BytePairs:
    """Encoder and decoder of one task. ``ranks`` must hold every single byte."""

    def __init__(self, ranks: dict[bytes, int], pattern: str = PATTERN):
        self.split = regex.compile(pattern).findall
        self.byte_ids = np.array([ranks[bytes([b])] for b in range(256)], np.int32)
        self.size = max(ranks.values()) + 1
        self.side_by_side = np.zeros(1 << 16, bool)
        merges = []
        for token, rank in ranks.items():
            for i in range(1, len(token)):
                self.side_by_side[token[i - 1] << 8 | token[i]] = True
                if token[:i] in ranks and token[i:] in ranks:
                    merges.append((ranks[token[:i]], ranks[token[i:]], rank))
        lft, rgt, merged = np.array(merges, np.int32).reshape(-1, 3).T
        self.db = duckdb.connect(config={"threads": 1, "memory_limit": "400MB", "temp_directory": ""})
        self._table("merges", lft=lft, rgt=rgt, merged=merged)
        self._table("vocabulary", id=np.array(list(ranks.values()), np.int32), letters=[t.decode("latin-1") for t in ranks])
        self.ids: dict[str, bytes] = {}
        self.older: dict[str, bytes] = {}

    def _table(self, name: str, **columns) -> None:
        self.db.register("given", pa.table(columns))
        self.db.execute(f"CREATE TABLE {name} AS SELECT * FROM given")
        self.db.unregister("given")

    def _parts(self, word: bytes) -> list[bytes]:
        if len(word) <= LONG_WORD:
            return [word]
        letters = np.frombuffer(word, np.uint8).astype(np.int32)
        cuts = np.flatnonzero(~self.side_by_side[letters[:-1] << 8 | letters[1:]]) + 1
        return [word[a:b] for a, b in zip([0, *cuts], [*cuts, len(word)])]

    def learn(self, words: list[str]) -> None:
        """Merge the bytes of new words and remember their ids."""
        parts = [self._parts(w.encode()) for w in words]
        flat = [p for ps in parts for p in ps]
        long = {i: p for i, p in enumerate(flat) if len(p) > LONG_WORD}
        short = [b"" if i in long else p for i, p in enumerate(flat)] if long else flat
        letters = np.frombuffer(b"".join(short), np.uint8)
        part = np.repeat(np.arange(len(flat), dtype=np.int32), np.fromiter(map(len, short), np.int64, len(flat)))
        self.db.register("symbols", pa.table({"word": part, "id": np.arange(len(letters), dtype=np.int64), "tok": self.byte_ids[letters]}))
        merged = self.db.sql(MERGE_SQL).to_arrow_table()
        self.db.unregister("symbols")
        if long:
            merged = pa.concat_tables([merged, self._merge_long(long)]).sort_by([("word", "ascending"), ("id", "ascending")])
        owner = np.repeat(np.arange(len(words)), [len(p) for p in parts])[merged.column("word").to_numpy()]
        tokens = merged.column("tok").to_numpy().astype(np.int32).tobytes()
        ends = np.searchsorted(owner, np.arange(len(words)), side="right") * 4
        start = 0
        for word, end in zip(words, ends.tolist()):
            self.ids[word] = tokens[start:end]
            start = end

    def _merge_long(self, parts: dict[int, bytes]) -> pa.Table:
        """Merge parts of over ``LONG_WORD`` bytes."""
        letters = np.frombuffer(b"".join(parts.values()), np.uint8)
        part = np.repeat(np.array(list(parts), np.int32), [len(p) for p in parts.values()])
        self.db.register("long_parts", pa.table({"word": part, "id": np.arange(len(letters), dtype=np.int64), "tok": self.byte_ids[letters]}))
        merged = self.db.sql(LONG_MERGE_SQL).to_arrow_table()
        self.db.unregister("long_parts")
        return merged

    def encode(self, texts: list[str | None]) -> list[np.ndarray]:
        """Ids of each text; null counts as empty."""
        owner, sections = [], []
        for i, text in enumerate(texts):
            for section in text_sections(text or ""):
                owner.append(i)
                sections.append(section)
        found: list[list[np.ndarray]] = [[] for _ in texts]
        start = size = 0
        for i, section in enumerate([*sections, None]):
            if section is None or size > SECTION:
                for at, ids in zip(owner[start:i], self._encode(sections[start:i])):
                    found[at].append(ids)
                start, size = i, 0
            size += len(section or "")
        return [ids[0] if len(ids) == 1 else np.concatenate([np.zeros(0, np.int32), *ids]) for ids in found]

    def _encode(self, texts: list[str]) -> list[np.ndarray]:
        split = list(map(self.split, texts))
        if len(self.ids) > REMEMBERED:
            self.older, self.ids = self.ids, {}
        new = []
        for word in set(chain.from_iterable(split)).difference(self.ids):
            if word in self.older:
                self.ids[word] = self.older[word]
            else:
                new.append(word)
        for start in range(0, len(new), LEARNED_AT_ONCE):
            self.learn(new[start : start + LEARNED_AT_ONCE])
        found = self.ids.__getitem__
        return [np.frombuffer(b"".join(map(found, words)), np.int32) for words in split]

    def decode(self, sequences: list[np.ndarray]) -> list[bytes]:
        """Bytes that each sequence of ids stands for."""
        text = np.repeat(np.arange(len(sequences), dtype=np.int32), np.fromiter(map(len, sequences), np.int64, len(sequences)))
        ids = np.concatenate([np.zeros(0, np.int32), *sequences])
        out: list[list[bytes]] = [[] for _ in sequences]
        for start in range(0, len(ids), DECODED_AT_ONCE):
            part = slice(start, start + DECODED_AT_ONCE)
            self.db.register("ids", pa.table({"text": text[part], "place": np.arange(len(ids[part]), dtype=np.int64), "id": ids[part]}))
            spelled = self.db.sql(SPELL_SQL).to_arrow_table()
            self.db.unregister("ids")
            for i, letters in zip(spelled.column(0).to_pylist(), spelled.column(1).to_pylist()):
                out[i].append(letters.encode("latin-1"))
        return list(map(b"".join, out))


def _worker(make: Callable[[BytePairs], Callable], ranks) -> Callable:
    return make(BytePairs(ranks.value))


def with_token_ids(docs: DataFrame, ranks_path: str, text: str = "text", ids: str = "token_ids") -> DataFrame:
    """Append the token ids (array of int) of a text column, whole texts, no special tokens.

    A null or empty text has no ids. Ids equal those of the tiktoken library.
    """
    spark = docs.sparkSession
    ranks = spark.sparkContext.broadcast(read_ranks(spark, ranks_path))
    place = docs.columns.index(text)
    return add_columns(docs, partial(_worker, lambda bpe: lambda rows: [bpe.encode(rows.column(place).to_pylist())], ranks), f"`{ids}` array<int>")


def with_decoded_text(docs: DataFrame, ranks_path: str, ids: str = "token_ids", text: str = "decoded") -> DataFrame:
    """Append the bytes (binary, UTF-8 for whole texts) that a column of token ids stands for.

    Null ids stand for no bytes.
    """
    spark = docs.sparkSession
    ranks = spark.sparkContext.broadcast(read_ranks(spark, ranks_path))
    place = docs.columns.index(ids)

    def make(bpe: BytePairs) -> Callable:
        return lambda rows: [bpe.decode([np.array(v or [], np.int32) for v in rows.column(place).to_pylist()])]

    return add_columns(docs, partial(_worker, make, ranks), f"`{text}` binary")


def _digests(bpe: BytePairs) -> Callable:
    from hashlib import sha256

    decimal = np.array([str(i) for i in range(bpe.size)], object)

    def work(rows: pa.RecordBatch) -> list:
        found = bpe.encode(rows.column(1).to_pylist())
        spelled = bpe.decode(found)
        return [
            list(map(len, found)),
            [sha256(" ".join(decimal[ids].tolist()).encode()).hexdigest() for ids in found],
            [sha256(s).hexdigest() for s in spelled],
        ]

    return work


def document_token_digests(spark: SparkSession, data_dir: str, ranks_path: str | None = None) -> DataFrame:
    """Encode every document, decode the ids again, and return counts and digests of both.

    Digests stand in for the sequences, so two corpora can be compared without moving their
    tokens. ``ranks_path`` defaults to the rank file in the folder TOKENIZER_DIR names.
    """
    path = ranks_path or os.path.join(os.environ["TOKENIZER_DIR"], RANK_FILE)
    ranks = spark.sparkContext.broadcast(read_ranks(spark, path))
    docs = documents(spark, data_dir, "doc_id", "text")
    return add_columns(docs, partial(_worker, _digests, ranks), "n_tokens long, ids_sha256 string, decoded_sha256 string").drop("text")
