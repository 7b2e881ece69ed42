"""Sequence patterns of any length, matched row by row with a small state.

A pattern is a list of :class:`Step`.  The state is the list of partial matches, each
holding its step, how often the step has been taken, and what may still come.  A row
can extend a partial match in several ways, and every way is followed, so all
matches are reported, overlaps included.  :class:`Matcher` runs a pattern on a stream
(:mod:`tidemark.streaming.keyed`); patterns of one or two steps over stored logs have
faster forms in :mod:`tidemark.operators.patterns`.
"""

from __future__ import annotations

from collections.abc import Iterable, Mapping
from dataclasses import dataclass

from tidemark.streaming.keyed import Context, KeyedFunction

# How a row follows the one taken before it: right after it; as the first later one that
# meets the condition; or as any later one that does.
NEXT, LATER, ANY = "next", "later", "any"


@dataclass(frozen=True)
class Step:
    """Rows that meet the condition ``name``, a boolean column.

    ``after`` says how the first of them follows the step before.  A loop takes
    ``least`` to ``most`` rows (None: no limit) that follow each other as ``inside`` says;
    a row that meets ``until`` ends it and never belongs to it.  A ``greedy`` loop takes
    every row it can, so that row cannot begin the next step instead.
    """

    name: str
    after: str = LATER
    least: int = 1
    most: int | None = 1
    inside: str = LATER
    greedy: bool = False
    optional: bool = False
    until: str | None = None

    def takes(self, row: Mapping) -> bool:
        return bool(row[self.name]) and not (self.until and row[self.until])


def repeat(steps: list[Step], times: int) -> list[Step]:
    """A group of steps several times in a row."""
    return steps * times


class Pattern:
    """Steps in order; ``within`` bounds the time from the first to the last row, exclusively."""

    def __init__(self, steps: list[Step], within: int | None = None):
        self.steps, self.within = steps, within
        #: The steps that may come after each one, and after the start (-1): optional ones can be left out.
        self.following = {i: self._following(i) for i in range(-1, len(steps))}

    def _following(self, i: int) -> list[int]:
        found = []
        for j in range(i + 1, len(self.steps)):
            found.append(j)
            if not self.steps[j].optional:
                break
        return found

    def _complete(self, i: int, count: int) -> bool:
        return count >= self.steps[i].least and all(s.optional for s in self.steps[i + 1:])

    def feed(self, partial: list[dict], row: Mapping, at: int, number: int) -> tuple[list[dict], list[dict]]:
        """Matches that end with a row, and the partial matches after it.

        ``number`` stands for the row in a match's ``rows``, a list of step names and numbers.
        """
        found: list[dict] = []
        left: list[dict] = []

        def take(p: dict, i: int, count: int) -> None:
            longer = {"step": i, "count": count, "loop": True, "then": self.following[i], "first": p["first"],
                      "last": at, "rows": [*p["rows"], [self.steps[i].name, number]]}
            left.append(longer)
            if self._complete(i, count):
                found.append(longer)

        for p in partial:
            if self.within is not None and at - p["first"] >= self.within:
                continue
            step, count = self.steps[p["step"]], p["count"]
            open_loop = p["loop"] and (step.most is None or count < step.most) and not (step.until and row[step.until])
            looped = open_loop and step.takes(row)
            if looped:
                take(p, p["step"], count + 1)
            if count >= step.least and not (step.greedy and looped):
                for j in p["then"]:
                    if self.steps[j].takes(row):
                        take(p, j, 1)
            loop = open_loop and (step.inside == ANY or step.inside == LATER and not looped)
            then = [j for j in p["then"] if self.steps[j].after == ANY
                    or self.steps[j].after == LATER and not self.steps[j].takes(row)]
            if loop or then and count >= step.least:
                left.append(p | {"loop": loop, "then": then})
        for j in self.following[-1]:
            if self.steps[j].takes(row):
                take({"first": at, "rows": []}, j, 1)
        # Nothing can come after a match whose last step is full.
        return found, [p for p in left if p["then"] or self._may_loop(p)]

    def _may_loop(self, p: dict) -> bool:
        most = self.steps[p["step"]].most
        return p["loop"] and (most is None or p["count"] < most)


class Matcher(KeyedFunction):
    """Reports a pattern's matches on a stream: the key, ``steps``, ``rows``, ``first_ms`` and ``last_ms``.

    ``number`` names the column that stands for a row; ``within`` of the pattern is in milliseconds.
    """

    OUTPUT = "steps array<string>, rows array<bigint>, first_ms bigint, last_ms bigint"

    def __init__(self, pattern: Pattern, number: str):
        self.pattern, self.number = pattern, number

    def on_row(self, context: Context, row: Mapping) -> Iterable[tuple]:
        found, context.value = self.pattern.feed(context.value or [], row, context.clock, row[self.number])
        for match in found:
            names, numbers = zip(*match["rows"])
            yield (*context.key, list(names), list(numbers), match["first"], match["last"])
