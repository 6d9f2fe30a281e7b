"""The ChatML template with reversible escaping, plus a parser and digests for auditing its output."""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterator, Sequence
from itertools import groupby
from urllib.parse import quote, unquote

from pyspark.sql import DataFrame

from hazemill.llm.chat import Rows, Template, Turn, map_rows

_TURN_PATTERN = re.compile(r"<\|im_start\|>(.*?)\n(.*?)<\|im_end\|>\n", re.DOTALL)
_DIGEST_SCHEMA = """conv_id long, n_turns long, turns_sha256 string, loss_chars long, loss_sha256 string,
    formatted_chars long, rewrites_history boolean"""


def escape(text: str) -> str:
    """Escape control tokens by inserting an extra backslash between ``<`` and ``|``."""
    return re.sub(r"<(?=\\*\|)", r"<\\", text)


def unescape(text: str) -> str:
    """Remove the backslashes added by ``escape``."""
    return re.sub(r"<\\(?=\\*\|)", "<", text)


def render(turns: Sequence[Turn]) -> str:
    """Wrap already escaped turns in ChatML markers and concatenate them."""
    return "".join([f"<|im_start|>{role}\n{text}<|im_end|>\n" for role, text in turns])


def parse(formatted_text: str) -> list[Turn]:
    """Parse ChatML text back into the original turns."""
    return [
        Turn(unquote(role), unescape(text))
        for role, text in _TURN_PATTERN.findall(formatted_text)
    ]


# Roles are percent-encoded because a newline would terminate the role.
CHATML = Template(render, lambda turn: Turn(quote(turn.role), escape(turn.text)))


def compute_conversation_digests(formatted_df: DataFrame) -> DataFrame:
    """Compute digests for each conversation from ``chat.format_conversations``, using only its text and loss mask.

    ``turns_sha256`` hashes the role and text of all ``n_turns`` turns, each value followed by a newline.
    ``loss_sha256`` hashes the ``loss_chars`` unescaped code points selected by the loss mask. SHA-256 is
    sequential, so the parts of a long conversation are processed in order by one task. Unsplit conversations
    are not shuffled.
    """
    parts_df = formatted_df.select(
        "conv_id", "part", "text", "loss_spans", "rewrites_history", "whole"
    )
    split_df = (
        parts_df.filter("NOT whole")
        .repartition("conv_id")
        .sortWithinPartitions("conv_id", "part")
    )
    return map_rows(
        parts_df.filter("whole"), _iter_digests, _DIGEST_SCHEMA
    ).unionByName(map_rows(split_df, _iter_digests, _DIGEST_SCHEMA))


def _iter_digests(parts: Rows) -> Iterator[tuple]:
    for conv_id, conv_parts in groupby(parts, lambda part: part["conv_id"]):
        turns_hash = hashlib.sha256()
        loss_hash = hashlib.sha256()
        n_turns = loss_chars = formatted_chars = 0
        rewrites_history = False
        for part in conv_parts:
            parsed_turns = parse(part["text"])
            loss_text = "".join(
                unescape(part["text"][span["start"] : span["end"]])
                for span in part["loss_spans"]
            )
            turns_hash.update(
                "".join(f"{role}\n{text}\n" for role, text in parsed_turns).encode()
            )
            loss_hash.update(loss_text.encode())
            n_turns += len(parsed_turns)
            loss_chars += len(loss_text)
            formatted_chars += len(part["text"])
            rewrites_history |= part["rewrites_history"]
        yield conv_id, n_turns, turns_hash.hexdigest(), loss_chars, loss_hash.hexdigest(), formatted_chars, rewrites_history
