"""SQL for exact arithmetic on sums of fractions, which ``decimal`` would round or overflow."""

from __future__ import annotations

WHOLE = "decimal(38,0)"
# One step of the division below adds six digits to every fraction.
STEP = 1_000_000


def quotient(top: str, bottom: str) -> str:
    """Whole quotient of two whole numbers, as a decimal and rounded down for positive ones.

    ``div`` would give a long, which is too small for sums of pay.
    """
    top, bottom = f"cast({top} AS {WHOLE})", f"cast({bottom} AS {WHOLE})"
    return f"cast(({top} - {top} % {bottom}) / {bottom} AS {WHOLE})"


def whole_part_of_sum(fractions: str) -> str:
    """The exact whole part of a sum of proper fractions, an array of (rest, n) longs.

    Long division, six digits at a time. Fractions over n1, n2, ... add up to a whole
    number, or miss it by at least 1 / (n1 * n2 * ...). So with more digits than that
    product has, and what was cut off made up for, the whole part is right. No common
    denominator is needed, which could outgrow any number type. n may reach 9 * 10^12.
    """
    blocks = f"int(4 + ceil(aggregate({fractions}, 0D, (x, f) -> x + log10(f.n)) / 6))"
    divided = f"""aggregate(sequence(1, {blocks}), named_struct('left', {fractions}, 'digits', cast(array() AS array<bigint>)),
        (d, i) -> named_struct(
            'left', transform(d.left, f -> named_struct('rest', f.rest * {STEP} % f.n, 'n', f.n)),
            'digits', concat(array(aggregate(d.left, 0L, (x, f) -> x + f.rest * {STEP} div f.n)), d.digits)))"""
    return f"aggregate({divided}.digits, bigint(size({fractions})), (carried, block) -> (carried + block) div {STEP})"
