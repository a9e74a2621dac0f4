"""Column expressions over chat-completion replies.

A reply holds ``choices: array<struct<idx, content, tool_calls>>``; a call
that timed out has null choices.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def sorted_choices(choices: Column | str) -> Column:
    """Choices in ascending ``idx`` order."""
    return F.array_sort(_col(choices), lambda l, r: F.when(l.idx < r.idx, -1).when(l.idx > r.idx, 1).otherwise(0))


def answer_text(choices: Column | str) -> Column:
    """Text of all choices by ``idx``, null content as '', joined by newlines.

    Null when the call has no choices (a timeout).
    """
    c = _col(choices)
    joined = F.array_join(F.transform(sorted_choices(c), lambda x: F.coalesce(x.content, F.lit(""))), "\n")
    return F.when(c.isNotNull(), joined)


def choice_count(choices: Column | str) -> Column:
    """Number of choices, 0 when there are none."""
    return F.coalesce(F.size(_col(choices)), F.lit(0)).cast("int")


def first_tool_calls(choices: Column | str) -> Column:
    """Tool calls of the choice with the smallest ``idx``, in list order."""
    return F.try_element_at(sorted_choices(_col(choices)), F.lit(1)).tool_calls


def first_text(choices: Column | str) -> Column:
    """Text of the choice with the smallest ``idx``, as it came."""
    return F.try_element_at(sorted_choices(_col(choices)), F.lit(1)).content
