"""Chat formatting with loss masks that are aligned by offsets.

A conversation is rendered as one text and encoded once. The byte spans of the turns to learn
from are then located among the tokens' spans by binary search. The template's markers are special
tokens, so no token reaches across the edge of a turn's text and the mask covers exactly that text.
"""

from __future__ import annotations

import re
from collections.abc import Collection, Iterable, Iterator
from itertools import groupby, islice
from operator import itemgetter
from pathlib import Path

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql.functions import asc_nulls_last, broadcast, col, lit, xxhash64
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tidetable.llm.arrays import (
    CHUNK_BYTES,
    counts_to_bounds,
    iter_chunks,
    concat_ranges,
)
from tidetable.llm.corpus import text_or_empty
from tidetable.llm.plans import fits_broadcast
from tidetable.llm.vocabulary import ID_TYPE, SPLIT_PATTERN, read_tokenizer_json
from tidetable.plans.materialize import materialize

TURN_START = "<turn>"
TEXT_START = "<text>"
TURN_END = "</turn>"
FORMATTED_SCHEMA = (
    "conv_id long, part long, formatted string, ids binary, loss_mask binary"
)

Turn = tuple[str, str]


class ChatTemplate:
    """Renders turns as ``<turn>role<text>text</turn>``, and reads them back.

    Inside roles and texts a backslash is doubled, and one is put after the first character of each
    marker and of each of the tokenizer's own special tokens. Content can thus never pose as either.
    The markers get the three ids after those of the byte-level BPE at ``tokenizer_path``.
    """

    def __init__(
        self, tokenizer_path: Path | str, loss_roles: Collection[str] = ("assistant",)
    ) -> None:
        ranks, controls = read_tokenizer_json(tokenizer_path)
        first_free = max([*ranks.values(), *controls.values()]) + 1
        controls |= {
            marker: first_free + n
            for n, marker in enumerate([TURN_START, TEXT_START, TURN_END])
        }
        self._encoding = tiktoken.Encoding(
            "chat",
            pat_str=SPLIT_PATTERN,
            mergeable_ranks=ranks,
            special_tokens=controls,
        )
        self._token_bytes = np.zeros(self._encoding.n_vocab, np.int64)
        for token, rank in [
            *ranks.items(),
            *[(name.encode(), rank) for name, rank in controls.items()],
        ]:
            self._token_bytes[rank] = len(token)
        self._loss_roles = frozenset(loss_roles)
        openings = [
            f"{re.escape(control[0])}(?={re.escape(control[1:])})"
            for control in controls
        ]
        self._needs_escape = re.compile("|".join([r"\\", *openings]))

    def escape(self, text: str) -> str:
        """The text with all control strings broken up."""
        return self._needs_escape.sub(r"\g<0>\\", text)

    @staticmethod
    def unescape(text: str) -> str:
        """The inverse of :meth:`escape`."""
        return re.sub(r"\\(.)", r"\1", text, flags=re.DOTALL)

    def render(self, turns: Iterable[Turn]) -> tuple[str, list[tuple[int, int]]]:
        """The formatted conversation, and the ascending UTF-8 byte spans of the texts to learn from."""
        formatted, spans = bytearray(), []
        for role, text in turns:
            formatted += f"{TURN_START}{self.escape(role)}{TEXT_START}".encode()
            body = self.escape(text).encode()
            if role in self._loss_roles:
                spans.append((len(formatted), len(formatted) + len(body)))
            formatted += body + TURN_END.encode()
        return formatted.decode(), spans

    def parse(self, formatted: str) -> list[Turn]:
        """The role and text of each turn of a formatted conversation."""
        found = re.findall(
            f"{TURN_START}(.*?){TEXT_START}(.*?){TURN_END}", formatted, re.DOTALL
        )
        return [(self.unescape(role), self.unescape(text)) for role, text in found]

    def encode(
        self, turns: Iterable[Turn], learn_turn_end: bool = False
    ) -> tuple[str, bytes, bytes]:
        """The formatted conversation, its packed ids, and a byte per id that is 1 under the loss."""
        formatted, spans = self.render(turns)
        ids = self._encoding.encode_to_numpy(formatted, allowed_special="all")
        offsets = counts_to_bounds(self._token_bytes[ids])
        token_starts = offsets[:-1]
        token_ends = offsets[1:]
        span_starts, span_ends = np.array(spans, np.int64).reshape(-1, 2).T
        first = np.searchsorted(token_ends, span_starts, side="right")
        beyond = np.searchsorted(
            token_starts, span_ends + learn_turn_end * len(TURN_END)
        )
        mask = np.zeros(len(token_starts), bool)
        mask[concat_ranges(first, beyond - first)] = True
        return formatted, ids.astype(ID_TYPE).tobytes(), mask.tobytes()

    def text_under_loss(self, ids: bytes, loss_mask: bytes) -> str:
        """What a model would learn to write: the masked ids, decoded and unescaped."""
        learned = np.frombuffer(ids, ID_TYPE)[np.frombuffer(loss_mask, bool)]
        return self.unescape(self._encoding.decode(learned.tolist()))


def format_conversations(
    turns: DataFrame,
    template: ChatTemplate,
    *,
    learn_turn_end: bool = False,
    max_turns: int = 1024,
) -> DataFrame:
    """Format rows of ``conv_id``, ``turn``, ``role`` and ``text`` for training.

    Returns ``conv_id``, ``part``, the ``formatted`` text, its packed ``ids``, the ``loss_mask`` and
    ``is_whole``. A conversation is one row, unless it has more than ``max_turns`` rows. Then it is
    spread over tasks and comes in parts, whose texts, ids and masks, joined in ascending order of
    ``part``, are those of the whole. With ``learn_turn_end`` the closing marker is learned as well.

    A null role or text is empty, and a long text is never cut. Rows without a turn number come last,
    ties are ordered by role and text, and repeated rows are repeated turns. Rows without a
    ``conv_id`` are left out. No rows give no rows.
    """
    rows = turns.select(
        col("conv_id").cast("long"), "turn", text_or_empty("role"), text_or_empty()
    )
    rows = rows.where(col("conv_id").isNotNull())
    oversized = materialize(
        rows.groupBy("conv_id").count().where(col("count") > max_turns)
    )
    oversized = broadcast(oversized) if fits_broadcast(oversized) else oversized
    order = [col("conv_id"), asc_nulls_last("turn"), col("role"), col("text")]
    schema = to_arrow_schema(StructType.fromDDL(FORMATTED_SCHEMA))

    def encoded(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        first_part = TaskContext.get().partitionId() << 32
        results = (
            (conv_id, part, *template.encode(its_turns, learn_turn_end))
            for part, (conv_id, its_turns) in enumerate(
                _iter_conversations(batches, max_turns), first_part
            )
        )
        return _batches(results, schema)

    def formatted(dealt: DataFrame) -> DataFrame:
        return (
            dealt.sortWithinPartitions(*order)
            .drop("turn")
            .mapInArrow(encoded, FORMATTED_SCHEMA)
        )

    # Unlike a shuffle by the join key itself, one by its hash is never dropped and then split for skew.
    whole = formatted(
        rows.join(oversized, "conv_id", "left_anti").repartition(xxhash64("conv_id"))
    )
    parts = formatted(
        rows.join(oversized, "conv_id", "left_semi").repartitionByRange(*order)
    )
    whole = whole.withColumns({"part": lit(0), "is_whole": lit(True)})
    return whole.union(parts.withColumn("is_whole", lit(False)))


def _iter_conversations(
    batches: Iterable[pa.RecordBatch], max_turns: int
) -> Iterator[tuple[int, list[Turn]]]:
    rows = (
        row
        for chunk in iter_chunks(batches)
        for row in zip(*chunk.to_pydict().values())
    )
    for conv_id, its_rows in groupby(rows, itemgetter(0)):
        while its_turns := [
            (role, text) for _, role, text in islice(its_rows, max_turns)
        ]:
            yield conv_id, its_turns


def _batches(results: Iterable[tuple], schema: pa.Schema) -> Iterator[pa.RecordBatch]:
    """Formatted rows in batches of bounded size."""
    held, n_tokens = [], 0
    for row in results:
        held.append(row)
        n_tokens += len(row[-1])
        if 4 * n_tokens >= CHUNK_BYTES:
            yield pa.record_batch(list(zip(*held)), schema=schema)
            held, n_tokens = [], 0
    if held:
        yield pa.record_batch(list(zip(*held)), schema=schema)
