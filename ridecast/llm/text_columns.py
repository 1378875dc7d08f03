"""Column expressions on whole texts that run inside the JVM."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

#: The characters between words: space, tab, line feed, vertical tab, form feed, carriage return.
BLANKS = " \t\n\x0b\x0c\r"


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Evaluate ``value`` once and use it in ``body`` as often as needed."""
    return F.get(F.transform(F.array(value), body), F.lit(0))


def split_words(text: Column) -> Column:
    """The words of a text in order; none for null, empty and blank texts."""
    trimmed = F.btrim(F.coalesce(text, F.lit("")), F.lit(BLANKS))
    return let(trimmed, lambda t: F.when(t != "", F.split(t, r"[\x20\x09-\x0D]+")).otherwise(F.array().cast("array<string>")))


#: Up to so many repeated windows are looked up one by one; more are matched by sorting. Both count the same.
FEW = 500


def repeated_window_words(words: Column) -> Column:
    """How many words lie in a 3-word window that occurs at least twice, its first occurrence included."""

    def previous(values: Column, i: Column, default: Column) -> Column:
        return F.coalesce(F.get(values, i - 1), default)

    def covered(places: Column) -> Column:
        """Words in the windows that begin at the given ascending places."""
        added = F.transform(places, lambda x, i: F.least(F.lit(3), x - previous(places, i, F.lit(-3))))
        return F.aggregate(added, F.lit(0), lambda total, x: total + x)

    def by_lookup(windows: Column, twice: Column) -> Column:
        marked = F.transform(windows, lambda h, i: F.when(F.array_contains(twice, h), i))
        return let(F.filter(marked, lambda i: i.isNotNull()), covered)

    def by_sorting(windows: Column) -> Column:
        ordered = F.sort_array(F.transform(windows, lambda h, i: F.struct(h.alias("h"), i.alias("at"))))
        same = lambda s, i, h: F.coalesce(F.get(s, i)["h"] == h, F.lit(False))
        twins = let(ordered, lambda s: F.filter(s, lambda x, i: same(s, i - 1, x["h"]) | same(s, i + 1, x["h"])))
        return let(F.sort_array(F.transform(twins, lambda x: x["at"])), covered)

    def count(windows: Column) -> Column:
        again = let(F.sort_array(windows), lambda s: F.filter(s, lambda h, i: h == F.get(s, i - 1)))
        chosen = let(
            F.array_distinct(again),
            lambda twice: F.when(F.size(twice) <= FEW, by_lookup(windows, twice)).otherwise(by_sorting(windows)),
        )
        return F.when(F.size(F.array_distinct(windows)) == F.size(windows), F.lit(0)).otherwise(chosen)

    def hashed(w: Column) -> Column:
        part = lambda start: F.slice(w, start, F.size(w) - 2)
        both = lambda x, y: F.xxhash64(x, y)
        return F.zip_with(F.zip_with(part(1), part(2), both), part(3), both)

    return let(words, lambda w: F.when(F.size(w) > 3, let(hashed(w), count)).otherwise(F.lit(0)))
