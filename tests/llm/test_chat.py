"""Test that formatted conversations round-trip and that the loss mask covers the assistant's text.

All conversation turns are synthetic.
"""

from hashlib import sha256

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import lit
from tokenizers import Tokenizer

from tests.llm.corpora import EDGE_CASE_TEXTS
from tests.support.compare import assert_rows
from tests.support.rows import frame
from tidetable.llm.chat import ChatTemplate, format_conversations
from tidetable.llm.chat_audit import conversation_digests
from tidetable.llm.jobs import TOKENIZER_FILE
from tidetable.llm.vocabulary import ID_TYPE, resolve_tokenizer_file

TURN_SCHEMA = "conv_id long, turn long, role string, text string"
FRAGMENTS = [
    "<turn>",
    "</turn>",
    "<text>",
    "<|endoftext|>",
    "<",
    "/turn>",
    "\\",
    " ",
    "\n",
    "é",
    "🙂",
    "ok",
]
ADVERSARIAL_TEXT = st.lists(st.sampled_from(FRAGMENTS), max_size=6).map("".join)


@pytest.fixture(scope="module")
def template():
    return ChatTemplate(resolve_tokenizer_file(TOKENIZER_FILE))


def expected_digests(conv_id, turns):
    transcript = "".join(f"{role}\n{text}\n" for role, text in turns)
    assistant_text = "".join(text for role, text in turns if role == "assistant")
    turns_digest, loss_digest = (
        sha256(text.encode()).hexdigest() for text in (transcript, assistant_text)
    )
    return conv_id, len(turns), turns_digest, len(assistant_text), loss_digest


@settings(deadline=None, database=None, derandomize=True, max_examples=300)
@given(
    st.lists(
        st.tuples(st.just("assistant") | ADVERSARIAL_TEXT, ADVERSARIAL_TEXT), max_size=4
    )
)
def test_content_cannot_inject_special_tokens(template, turns):
    formatted, ids, mask = template.encode(turns)
    assert template.parse(formatted) == turns and "<|endoftext|>" not in formatted
    assert template.text_under_loss(ids, mask) == "".join(
        text for role, text in turns if role == "assistant"
    )


def test_token_ids_match_tokenizer_with_special_tokens_added(template):
    tokenizer = Tokenizer.from_file(str(resolve_tokenizer_file(TOKENIZER_FILE)))
    tokenizer.add_special_tokens(["<turn>", "<text>", "</turn>"])
    formatted, ids, _ = template.encode(
        [("assistant", text or "") for text in EDGE_CASE_TEXTS]
    )
    assert (
        np.frombuffer(ids, ID_TYPE).tolist()
        == tokenizer.encode(formatted, add_special_tokens=False).ids
    )


def test_loss_mask_can_include_end_of_turn_token(template):
    formatted, ids, mask = template.encode(
        [("user", "a"), ("assistant", "b")], learn_turn_end=True
    )
    assert formatted == "<turn>user<text>a</turn><turn>assistant<text>b</turn>"
    assert template.text_under_loss(ids, mask) == "b</turn>"


def test_edge_cases(spark, template):
    tied = [
        (1, None, "user", "last"),
        (1, 0, "user", "b"),
        (1, 0, "user", "a"),
        (1, 0, None, None),
    ]
    rows = [
        *tied,
        tied[1],
        (None, 0, "user", "lost"),
        *[(2, n, "assistant", t) for n, t in enumerate(EDGE_CASE_TEXTS)],
    ]
    turns = frame(spark, TURN_SCHEMA, rows).withColumns(
        dict.fromkeys(["count", "part", "ids"], lit(0))
    )
    result = conversation_digests(format_conversations(turns, template), template).drop(
        "formatted_chars"
    )
    sorted_turns = [
        ("", ""),
        ("user", "a"),
        ("user", "b"),
        ("user", "b"),
        ("user", "last"),
    ]
    assert_rows(
        result,
        [
            expected_digests(1, sorted_turns),
            expected_digests(
                2, [("assistant", text or "") for text in EDGE_CASE_TEXTS]
            ),
        ],
    )


def test_oversized_conversation_is_split_losslessly(spark, template):
    turns = [(("user", "assistant")[n % 2], f"turn {n}") for n in range(200)]
    rows = [(5, n, *turn) for n, turn in enumerate(turns)] + [(6, 0, *turns[0])]
    formatted = format_conversations(
        frame(spark, TURN_SCHEMA, rows).repartition(3), template, max_turns=16
    )
    parts = formatted.filter("NOT is_whole").orderBy("part").collect()
    concatenated = [
        b"".join(part[name] for part in parts) for name in ("ids", "loss_mask")
    ]
    assert len(parts) >= 13 and (
        "".join(part.formatted for part in parts),
        *concatenated,
    ) == template.encode(turns)
    result = conversation_digests(formatted, template).drop("formatted_chars")
    assert_rows(result, [expected_digests(5, turns), expected_digests(6, turns[:1])])


def test_empty_input(spark, template):
    assert_rows(
        conversation_digests(
            format_conversations(frame(spark, TURN_SCHEMA, []), template), template
        ),
        [],
    )
