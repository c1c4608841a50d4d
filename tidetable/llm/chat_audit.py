"""Digests for auditing the model inputs and training targets in formatted conversations."""

from __future__ import annotations

from collections.abc import Iterator
from hashlib import sha256

from pyspark.sql import DataFrame

from tidetable.llm.chat import ChatTemplate
from tidetable.operators.python_rows import KeyedRows, map_groups, map_partitions

DIGEST_SCHEMA = "n_turns long, turns_sha256 string, loss_chars long, loss_sha256 string, formatted_chars long"


def conversation_digests(df: DataFrame, template: ChatTemplate) -> DataFrame:
    """Compute digests of the parsed turns and the decoded target tokens for each ``conv_id``.

    ``turns_sha256`` hashes the newline-terminated role and text of all ``n_turns`` turns.
    ``loss_sha256`` hashes the ``loss_chars`` code points selected by the loss mask. Unsplit
    conversations are processed without a shuffle. Hashing is sequential, so the parts of an
    oversized conversation are streamed through a single task in order.
    """

    def compute_digests(_: tuple, parts: Iterator[tuple]) -> Iterator[tuple]:
        turns_hash = sha256()
        loss_hash = sha256()
        n_turns = 0
        loss_chars = 0
        formatted_chars = 0
        for part in parts:
            for role, text in template.parse(part.formatted):
                turns_hash.update(f"{role}\n{text}\n".encode())
                n_turns += 1
            target_text = template.text_under_loss(part.ids, part.loss_mask)
            loss_hash.update(target_text.encode())
            loss_chars += len(target_text)
            formatted_chars += len(part.formatted)
        yield n_turns, turns_hash.hexdigest(), loss_chars, loss_hash.hexdigest(), formatted_chars

    def compute_row_digests(rows: KeyedRows) -> Iterator[tuple]:
        return (
            (*key, *result)
            for key, row in rows
            for result in compute_digests(key, iter([row]))
        )

    unsplit = map_partitions(
        df.filter("is_whole"), ["conv_id"], compute_row_digests, DIGEST_SCHEMA
    )
    return unsplit.union(
        map_groups(
            df.filter("NOT is_whole"),
            ["conv_id"],
            ["part"],
            compute_digests,
            DIGEST_SCHEMA,
        )
    )
