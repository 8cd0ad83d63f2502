"""Document fingerprints from closed syncmers.

A stretch of ``SPAN`` bytes is a closed syncmer if the smallest hash among its
inner stretches of ``INNER`` bytes lies at its very start or end. Whether it is
one depends on nothing around it, so an edit changes only the anchors that it
touches. A fingerprint lists a text's anchors in order, each with the distance
from the one before; two fingerprints are compared by the anchors that they
share at matching distances.
"""

from __future__ import annotations

import base64

import numpy as np
import pyarrow as pa
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, StringType

from teamusage.llm.work import mixed

INNER = 8
SPAN = 40
WINDOW = SPAN - INNER + 1
ANCHOR = np.dtype([("gap", "u1"), ("code", "<u2")])
LONGEST_GAP = 255
SLACK = 8  # neighbouring anchors may be this much closer or farther in the other text


def fingerprint(text: str | None) -> str:
    """The anchors of a whole text in base64. A text shorter than a span is one
    anchor; a null or empty text has none. Runs of equal anchors count once."""
    raw = (text or "").encode()
    if len(raw) < SPAN:
        anchors = np.zeros(min(1, len(raw)), ANCHOR)
        if raw:
            padded = np.frombuffer(raw.ljust(SPAN, b"\0"), "<u8")
            anchors["code"] = mixed(padded * np.arange(1, 11, 2, dtype=np.uint64)).sum() >> np.uint64(48)
        return base64.b64encode(anchors.tobytes()).decode()
    inner = np.empty(len(raw) - INNER + 1, np.uint64)
    for i in range(min(INNER, len(inner))):
        inner[i::INNER] = np.frombuffer(raw, "<u8", (len(raw) - i) // INNER, i)
    inner = mixed(inner)
    least, width = inner, 1
    while width < WINDOW:  # sliding minimum by doubling
        step = min(width, WINDOW - width)
        least, width = np.minimum(least[:-step], least[step:]), width + step
    first, last = inner[:len(least)], inner[WINDOW - 1:]
    at = np.flatnonzero((least == first) | (least == last))
    codes = sum(mixed(inner[at + INNER * k] + np.uint64(k)) for k in range(SPAN // INNER)) >> np.uint64(48)
    new = np.ones(len(at), bool)
    new[1:] = codes[1:] != codes[:-1]
    at, codes = at[new], codes[new]
    anchors = np.empty(len(at), ANCHOR)
    anchors["gap"], anchors["code"] = np.minimum(np.diff(at, prepend=0), LONGEST_GAP), codes
    return base64.b64encode(anchors.tobytes()).decode()


def likeness(left: str | None, right: str | None) -> float:
    """Share of the anchors (0 to 1) that two texts have in common in matching
    places: an anchor counts if a neighbour is shared at the same distance.
    Equal fingerprints have 1, also those of two empty texts; null counts as empty."""
    if (left or "") == (right or ""):
        return 1.0
    (codes, at), (other_codes, other_at) = map(places, (left, right))
    if not len(codes) or not len(other_codes):
        return 0.0
    _, i, j = np.intersect1d(codes, other_codes, assume_unique=True, return_indices=True)
    order = np.argsort(at[i])
    shift = (at[i] - other_at[j])[order]
    steady = np.abs(np.diff(shift)) <= SLACK
    matched = np.zeros(len(shift), bool)
    matched[1:] |= steady
    matched[:-1] |= steady
    return float(matched.sum() / max(len(codes), len(other_codes)))


def places(text: str | None) -> tuple[np.ndarray, np.ndarray]:
    """The distinct codes of a fingerprint and where each comes first."""
    anchors = np.frombuffer(base64.b64decode(text or ""), ANCHOR)
    codes, first = np.unique(anchors["code"], return_index=True)
    return codes, np.cumsum(anchors["gap"], dtype=np.int64)[first]


@F.arrow_udf(StringType())
def fingerprints(texts: pa.Array) -> pa.Array:
    """Column of fingerprints of a text column; never null."""
    return pa.array([fingerprint(t.as_py()) for t in texts], pa.string())


@F.arrow_udf(DoubleType())
def likenesses(left: pa.Array, right: pa.Array) -> pa.Array:
    """Column of the likeness of two fingerprint columns."""
    return pa.array([likeness(a.as_py(), b.as_py()) for a, b in zip(left, right, strict=True)], pa.float64())
