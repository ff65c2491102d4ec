"""Apply chat templates to conversations using vectorised byte operations.

A formatted turn is a sequence of segments: markers, the role name and the escaped text. For each
batch of turns, NumPy computes every segment's length and output offset, and every byte's output
index. Each segment column is then scattered into one preallocated Arrow buffer.
"""

import hashlib
import itertools
import re
from collections.abc import Iterable, Iterator, Mapping
from dataclasses import dataclass
from functools import cached_property, partial
from operator import itemgetter

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from logtally.llm.arrays import (
    lengths_to_offsets,
    get_bytes_and_offsets,
    offsets_to_row_indices,
    concat_ranges,
    run_offsets,
    string_array,
    struct_list_array,
)
from logtally.llm.corpus import clean_text
from logtally.llm.tasks import (
    Batches,
    map_batches,
    iter_text_chunks,
    align_batches_to_groups,
)

SECTION_TURNS = 256
PART_BYTES = 1024**2

_ESCAPE = "\\"
_ESCAPED = re.compile(r"\\(.)", re.DOTALL)
_LAST_SECTION = 2**63 - 1


@dataclass(frozen=True)
class ChatTemplate:
    """The control strings that delimit each turn.

    ``roles`` maps each known role to its prefix and suffix. A turn with any other role is rendered
    as ``other[0]``, the role, ``other[1]``, the text, ``other[2]``. Roles and texts are escaped by
    doubling backslashes and inserting a backslash after the first character of each control string.
    """

    roles: Mapping[str, tuple[str, str]]
    other: tuple[str, str, str] = ("[ROLE]", "[/ROLE]", "[/TURN]")
    trained_role: str = "assistant"

    def __post_init__(self):
        prefixes = [prefix for prefix, _ in self.roles.values()] + [self.other[0]]
        if len(set(prefixes)) < len(prefixes):
            raise ValueError("each role needs an opener of its own")
        for left, right in itertools.product(self.controls, repeat=2):
            if len(left) < 2 or _ESCAPE in left:
                raise ValueError(
                    f"{left!r} is too short to escape, or holds a backslash"
                )
            overlaps = any(
                right.startswith(left[start:]) for start in range(1, len(left))
            )
            if overlaps or (left != right and left in right):
                raise ValueError(f"{left!r} and {right!r} can overlap")

    @cached_property
    def controls(self) -> list[str]:
        return sorted({*itertools.chain(*self.roles.values()), *self.other})

    def escape(self, texts: pa.Array) -> pa.Array:
        texts = pc.replace_substring(texts, _ESCAPE, 2 * _ESCAPE)
        for control in self.controls:
            texts = pc.replace_substring(
                texts, control, control[0] + _ESCAPE + control[1:]
            )
        return texts

    def parse(self, formatted: str) -> Iterator[tuple[str, str]]:
        """Parse formatted text and yield the original (role, text) of each turn."""
        role_by_prefix = {prefix: role for role, (prefix, _) in self.roles.items()}
        segments = re.split(f"({'|'.join(map(re.escape, self.controls))})", formatted)
        pairs = zip(segments[1::2], map(unescape, segments[2::2]))
        for prefix, content in pairs:
            yield (
                (role_by_prefix[prefix], content)
                if prefix in role_by_prefix
                else (content, next(pairs)[1])
            )
            next(pairs)


INSTRUCTION_TEMPLATE = ChatTemplate(
    {
        "system": ("<<SYS>>", "<</SYS>>"),
        "user": ("[INST]", "[/INST]"),
        "assistant": ("<s>", "</s>"),
    }
)


def unescape(text: str) -> str:
    return _ESCAPED.sub(r"\1", text)


def format_conversations(
    turns: DataFrame,
    template: ChatTemplate = INSTRUCTION_TEMPLATE,
    section_turns: int = SECTION_TURNS,
    part_bytes: int = PART_BYTES,
) -> DataFrame:
    """Format (conv_id, turn, role, text) rows as (conv_id, section, part, text, loss_spans).

    A typical conversation produces one row. Very long ones are distributed across tasks in sections
    of ``section_turns`` turn numbers, then split at turn boundaries into parts of about
    ``part_bytes``. Concatenate the rows in (section, part) order to get the full text.
    ``loss_spans`` holds the (start, end) code point offsets in ``text`` of the trained role's
    messages, excluding markers.

    A null role or text is treated as empty. Null turn numbers sort last, ties are broken by role
    and text, and duplicate rows are kept as separate turns. Rows with a null conv_id are dropped,
    and extra columns are ignored.
    """
    valid_turns = turns.filter(F.isnotnull("conv_id")).select(
        F.col("conv_id").cast("long"),
        F.col("turn").cast("long"),
        clean_text("role").alias("role"),
        clean_text("text").alias("text"),
    )
    section = F.coalesce(F.expr(f"turn div {section_turns}"), F.lit(_LAST_SECTION))
    sort_columns = ["turn", "role", "text"]
    preceding_window = (
        Window.partitionBy("conv_id", "section")
        .orderBy(*sort_columns)
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    turn_bytes = (
        F.octet_length("role") + F.octet_length("text") + len("".join(template.other))
    )
    turns_with_parts = valid_turns.withColumn("section", section).withColumn(
        "part",
        F.floor(F.zeroifnull(F.sum(turn_bytes).over(preceding_window)) / part_bytes),
    )

    def render_batches(batches: Batches) -> Iterator[list]:
        for batch in align_batches_to_groups(
            iter_text_chunks(batches), "conv_id", "section", "part"
        ):
            yield _render_turns(template, batch)

    return map_batches(
        turns_with_parts.sortWithinPartitions("conv_id", "section", *sort_columns),
        render_batches,
        "conv_id long, section long, part long, text string, "
        "loss_spans array<struct<start:int, end:int>>",
    )


def _render_turns(template: ChatTemplate, turns: pa.RecordBatch) -> list:
    segments = _segments(template, turns)
    byte_lengths, char_lengths = (
        np.column_stack([length_fn(column).to_numpy() for column in segments.values()])
        for length_fn in (pc.binary_length, pc.utf8_length)
    )
    byte_offsets = lengths_to_offsets(byte_lengths.ravel())
    char_offsets = lengths_to_offsets(char_lengths.ravel())
    stride = len(segments)

    output = np.frombuffer(pa.allocate_buffer(int(byte_offsets[-1])), np.uint8)
    for i, column in enumerate(segments.values()):
        output[concat_ranges(byte_offsets[i:-1:stride], byte_lengths[:, i])] = (
            get_bytes_and_offsets(column)[0]
        )

    keys = [turns[key].to_numpy() for key in ("conv_id", "section", "part")]
    part_offsets = run_offsets(*keys)
    trained_indices = np.flatnonzero(pc.equal(turns["role"], template.trained_role))
    part_indices = offsets_to_row_indices(part_offsets)[trained_indices]
    text_indices = trained_indices * stride + list(segments).index("text")
    part_starts = char_offsets[part_offsets[part_indices] * stride]
    start = char_offsets[text_indices] - part_starts
    end = char_offsets[text_indices + 1] - part_starts
    return [
        *(key[part_offsets[:-1]] for key in keys),
        string_array(output, byte_offsets[part_offsets * stride]),
        struct_list_array(part_indices, len(part_offsets) - 1, start=start, end=end),
    ]


def _segments(template: ChatTemplate, turns: pa.RecordBatch) -> dict[str, pa.Array]:
    """Return the segment columns in output order. Name and divider are empty for known roles."""
    role_indices = pc.index_in(
        turns["role"], pa.array(list(template.roles), pa.string())
    )
    markers = [(prefix, "", suffix) for prefix, suffix in template.roles.values()]
    prefix, divider, suffix = (
        pa.array(column).take(role_indices.fill_null(len(markers)))
        for column in zip(*markers, template.other)
    )
    name = template.escape(pc.if_else(role_indices.is_null(), turns["role"], ""))
    text = template.escape(turns["text"])
    return {
        "opener": prefix,
        "name": name,
        "divider": divider,
        "text": text,
        "closer": suffix,
    }


def audit_formatting(
    formatted: DataFrame, template: ChatTemplate = INSTRUCTION_TEMPLATE
) -> DataFrame:
    """Parse formatted conversations and compute digests for comparison with the source data.

    ``turns_sha256`` hashes the role, a newline, the text and a newline for each turn.
    ``loss_sha256`` and ``loss_chars`` cover the unescaped text within the loss spans. Hashing is
    sequential, so all parts of a conversation are streamed through one task in small batches.
    """
    return map_batches(
        formatted.repartition("conv_id").sortWithinPartitions(
            "conv_id", "section", "part"
        ),
        partial(_audit_batches, template),
        "conv_id long, n_turns long, turns_sha256 string, loss_chars long, loss_sha256 string, "
        "formatted_chars long",
    )


def _audit_batches(template: ChatTemplate, batches: Batches) -> Iterator[list]:
    parts = (part for chunk in iter_text_chunks(batches) for part in chunk.to_pylist())
    conversations = itertools.groupby(parts, itemgetter("conv_id"))
    digests = (
        (conv_id, *_digest_conversation(template, group))
        for conv_id, group in conversations
    )
    while rows := list(itertools.islice(digests, 10_000)):
        yield [list(column) for column in zip(*rows)]


def _digest_conversation(
    template: ChatTemplate, parts: Iterable[dict]
) -> tuple[int, str, int, str, int]:
    turns_hash = hashlib.sha256()
    loss_hash = hashlib.sha256()
    n_turns = loss_chars = formatted_chars = 0
    for part in parts:
        formatted_chars += len(part["text"])
        for role, text in template.parse(part["text"]):
            turns_hash.update(f"{role}\n{text}\n".encode())
            n_turns += 1
        for span in part["loss_spans"]:
            text = unescape(part["text"][span["start"] : span["end"]])
            loss_hash.update(text.encode())
            loss_chars += len(text)
    return (
        n_turns,
        turns_hash.hexdigest(),
        loss_chars,
        loss_hash.hexdigest(),
        formatted_chars,
    )
