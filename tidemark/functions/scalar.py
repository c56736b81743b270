"""Scalar column expressions.

Each helper returns a ``Column`` built from Spark's own functions, so it stays
inside whole-stage code generation and never calls back into Python. None of
them depends on the session time zone.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Prefix written in front of the last four characters of a masked card number.
CARD_MASK_PREFIX = "xxxx-xxxx-xxxx-"
# Replacement for a card number too short to keep four characters of.
CARD_MASK_FULL = "xxxx-xxxx-xxxx-xxxx"

EPOCH_NTZ = "timestamp_ntz'1970-01-01 00:00:00'"


def col_of(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def round2(x: str | Column) -> Column:
    """Round to two decimals on the exact binary value, ties to the even digit.

    2.675 is stored as 2.67499999..., so it gives 2.67, while ``round`` and
    ``bround`` give 2.68. ``format_number`` with a pattern uses the exact value.
    """
    return F.call_function("format_number", col_of(x), F.lit("0.##")).try_cast("double")


def mask_card(card: str | Column) -> Column:
    """Mask a card number, keeping its last four characters as stored.

    A null card stays null; a card shorter than four characters is masked whole.
    """
    card = col_of(card)
    return (F.when(card.isNull(), F.lit(None).cast("string"))
            .when(F.char_length(card) >= 4, F.concat(F.lit(CARD_MASK_PREFIX), F.substring(card, -4, 4)))
            .otherwise(F.lit(CARD_MASK_FULL)))


def customer_name(last: str | Column, first: str | Column) -> Column:
    """``last,first`` with a null part written as the text ``null``."""
    return F.concat(F.coalesce(col_of(last), F.lit("null")), F.lit(","),
                    F.coalesce(col_of(first), F.lit("null")))


def amount(price: str | Column = "price", quantity: str | Column = "quantity") -> Column:
    """Price times quantity as a double."""
    return col_of(quantity).cast("double") * col_of(price).cast("double")


def points(total: str | Column) -> Column:
    """Reward points: the amount truncated toward zero (1100.99 gives 1100, -3.5 gives -3)."""
    return col_of(total).cast("long")


def next_workday(d: str | Column) -> Column:
    """The next working day: Friday to Sunday go to Monday, other days add one."""
    d = col_of(d)
    dow = F.dayofweek(d)  # Sunday = 1 ... Saturday = 7
    return F.date_add(d, F.when(dow == 6, 3).when(dow == 7, 2).otherwise(1))


def ntz_micros(ntz: str | Column) -> Column:
    """Microseconds from 1970-01-01 00:00 to a zone-less wall-clock value."""
    return F.timestamp_diff("MICROSECOND", F.expr(EPOCH_NTZ), col_of(ntz))


def utc_instant(ntz: str | Column) -> Column:
    """Read a zone-less wall-clock value as UTC and return the instant."""
    return F.timestamp_micros(ntz_micros(ntz))


def utc_wall_clock(ts: str | Column) -> Column:
    """The UTC wall-clock time of an instant, as a zone-less value."""
    return F.timestamp_add("MICROSECOND", F.unix_micros(col_of(ts)), F.expr(EPOCH_NTZ))


def local_to_epoch_seconds(local_ts: str | Column, zone: str) -> Column:
    """Epoch seconds of the instant at which clocks in ``zone`` show ``local_ts``.

    A skipped local time moves forward by the gap and a repeated one takes the
    earlier offset; fractions are cut toward negative infinity.
    """
    utc_wall = F.convert_timezone(F.lit(zone), F.lit("UTC"), col_of(local_ts))
    micros = ntz_micros(utc_wall)
    return F.floor(micros / F.lit(1_000_000)).cast("long")
