"""Round-trip tests for chat formatting. All conversation turns are synthetic."""

import hashlib
import random
import re
from collections import defaultdict

import pytest

from pawledger.llm.chat import (
    ChatTemplate,
    format_conversations,
    render_turns,
    transcript_digests,
)
from pawledger.operators.relational import create_local_df
from tests.llm.support import prose, with_conflicting_columns
from tests.support import sort_rows, get_physical_plan, rows

SCHEMA = "conv_id long, turn long, role string, text string"
TEMPLATES = [
    ChatTemplate(),
    ChatTemplate("<|im_start|>", "\n", "<|im_end|>\n"),
    ChatTemplate("##", "::", "\n\n", "%"),
]
DIGEST_COLUMNS = ("conv_id", "n_turns", "turns_sha256", "loss_chars", "loss_sha256")


def compute_source_digests(records):
    conversations = defaultdict(list)
    for conv_id, turn, role, text in records:
        conversations[conv_id].append((turn is None, turn, role or "", text or ""))
    for conv_id, turns in conversations.items():
        full_text = "".join(f"{role}\n{text}\n" for *_, role, text in sorted(turns))
        loss_text = "".join(
            text for *_, role, text in sorted(turns) if role == "assistant"
        )
        full_digest, loss_digest = (
            hashlib.sha256(text.encode()).hexdigest() for text in (full_text, loss_text)
        )
        yield conv_id, len(turns), full_digest, len(loss_text), loss_digest


@pytest.mark.parametrize("template", TEMPLATES)
def test_arbitrary_text_and_roles_round_trip(spark, template):
    rng = random.Random(8)
    markers = [template.opening, template.separator, template.closing, template.escape]
    fragments = [
        *markers,
        *"".join(markers),
        template.closing[:-2],
        *"0123é𝒳 \r",
        "assistant",
    ]

    def random_text():
        return "".join(rng.choices(fragments, k=rng.randrange(6)))

    records = [
        (i // 4, i, rng.choice(("assistant", "user", random_text())), random_text())
        for i in range(3000)
    ]
    digests_df = transcript_digests(
        format_conversations(create_local_df(spark, records, SCHEMA), template),
        template,
    )
    assert rows(digests_df.where("round_trip"), *DIGEST_COLUMNS) == sort_rows(
        compute_source_digests(records)
    )
    assert not re.search("Python|Arrow|Pandas", get_physical_plan(digests_df))


def test_escapes_only_text_that_conflicts_with_template(spark):
    texts = [r"C:\pets # 1: <b>", "a </turn>\n### assistant: b", r"\1"]
    turns_df = create_local_df(
        spark, [(0, turn, "user", text) for turn, text in enumerate(texts)], SCHEMA
    )
    assert rows(render_turns(turns_df), "turn", "escape_level", "body") == [
        (0, 0, texts[0]),
        (1, 1, "a \\2\n\\1 assistant: b"),
        (2, 1, r"\01"),
    ]


def test_formats_transcript_with_loss_spans_and_parts(spark):
    turns_df = create_local_df(
        spark, [(1, 1, "assistant", "Wé do."), (1, 0, "user", "𝒳?")], SCHEMA
    )
    (transcript,) = format_conversations(turns_df).collect()
    assert transcript.formatted == "### user: 𝒳?</turn>\n### assistant: Wé do.</turn>\n"
    assert [
        transcript.formatted[span.start :][: span.length]
        for span in transcript.loss_spans
    ] == ["Wé do."]
    (_, first_part), (_, second_part) = rows(
        format_conversations(turns_df, turns_per_part=1), "part", "formatted"
    )
    assert first_part + second_part == transcript.formatted


def test_parser_returns_null_for_malformed_transcripts(spark):
    malformed = [
        "### user: open",
        "user: a</turn>\n",
        "### user</turn>\n",
        "### a: ### b: c</turn>\n",
    ]
    parsed_df = create_local_df(spark, zip(malformed), "text string").selectExpr(
        ChatTemplate().parsed("text")
    )
    assert rows(parsed_df) == [(None,)] * len(malformed)


def test_handles_edge_case_rows(spark):
    records = [
        *[(1, 0, "assistant", "same")] * 2,
        *(
            (1, 0, "user", "tie"),
            (1, None, "assistant", "last"),
            (1, 5, None, None),
            (None, 0, "assistant", ""),
        ),
        (2, 0, "assistant", prose(1, 200_000) + "###"),
        *((3, turn, "assistant", "é") for turn in range(20_000)),
    ]
    turns_df = with_conflicting_columns(
        create_local_df(spark, records, SCHEMA),
        "body",
        "head",
        "part",
        "formatted",
        "piece",
    )
    unsplit_df = format_conversations(turns_df, turns_per_part=None)
    assert rows(transcript_digests(unsplit_df), *DIGEST_COLUMNS) == sort_rows(
        compute_source_digests(records)
    )
    assert (
        format_conversations(turns_df).where("conv_id = 3 AND round_trip").count() == 5
    )
    assert format_conversations(turns_df.limit(0)).isEmpty()
