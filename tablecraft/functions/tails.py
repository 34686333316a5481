"""Tail probabilities for converting test statistics to p-values.

These take Python scalars and run once per test or model term. The continued fractions come from the
NIST Digital Library of Mathematical Functions, section 8.9, and DiDonato and Morris (1992).
"""

import math
from collections.abc import Iterable
from itertools import count

_CONVERGENCE_TOLERANCE = 1e-15
# At or above this value, three terms of Stirling's series are accurate to working precision.
_STIRLING_THRESHOLD = 50


def _continued_fraction(terms: Iterable[tuple[float, float]]) -> float:
    """Evaluate ``a1 / (b1 + a2 / (b2 + ...))`` using the modified Lentz method."""
    tiny = 1e-150
    value, c, d = tiny, tiny, 0.0
    for a, b in terms:
        c = (b + a / c) or tiny
        d = 1 / ((b + a * d) or tiny)
        value *= c * d
        if not abs(c * d - 1) > _CONVERGENCE_TOLERANCE:
            break
    return value


def _log_beta(a: float, b: float) -> float:
    """Compute ``log B(a, b)``, avoiding catastrophic cancellation between large log-gammas."""

    def stirling_correction(z: float) -> float:
        return (1 / 12 - (1 / 360 - 1 / (1260 * z * z)) / (z * z)) / z

    small, large = sorted((a, b))
    z = large + _STIRLING_THRESHOLD
    log_ratio = (z - 0.5) * math.log1p(small / z) + small * (math.log(z + small) - 1)
    log_ratio += stirling_correction(z + small) - stirling_correction(z)
    log_ratio -= sum(
        math.log1p(small / (large + step)) for step in range(_STIRLING_THRESHOLD)
    )
    return math.lgamma(small) - log_ratio


def _regularized_beta(x: float, complement: float, a: float, b: float) -> float:
    """Compute ``I_x(a, b)``. ``complement`` is ``1 - x``, passed separately for precision."""
    if x <= 0:
        return 0.0
    if x * (b + 1) > complement * (a + 1):
        return 1 - _regularized_beta(complement, x, b, a)
    offset = a * complement - b * x + 1

    def generate_terms():
        yield 1.0, a * offset / (a + 1)
        for m in count(1):
            coeff = m * (b - m) * x / (a + 2 * m - 1)
            alpha = (a + m - 1) * (a + b + m - 1) * coeff * x / (a + 2 * m - 1)
            yield alpha, m + coeff + (a + m) * (offset + m * (1 + complement)) / (
                a + 2 * m + 1
            )

    log_powers = -a * math.log1p(complement / x) - b * math.log1p(x / complement)
    return math.exp(log_powers - _log_beta(a, b)) * _continued_fraction(
        generate_terms()
    )


def chi_square_tail(statistic: float, dof: float) -> float:
    """Return the chi-square upper-tail probability with ``dof`` degrees of freedom."""
    a, x = dof / 2, statistic / 2
    if x <= 0 or a <= 0:
        return 1.0
    prefactor = math.exp(a * math.log(x) - x - math.lgamma(a))
    if x >= a + 1:
        terms = ((-k * (k - a) if k else 1.0, x + 2 * k + 1 - a) for k in count())
        return prefactor * _continued_fraction(terms)
    term = total = 1 / a
    for k in count(1):
        term *= x / (a + k)
        total += term
        if not term > total * _CONVERGENCE_TOLERANCE:
            break
    return 1 - prefactor * total


def f_tail(statistic: float, numerator_dof: float, denominator_dof: float) -> float:
    """Return the upper-tail probability of ``statistic`` under the F-distribution."""
    scaled = max(statistic, 0.0) * numerator_dof
    total = denominator_dof + scaled
    return _regularized_beta(
        denominator_dof / total, scaled / total, denominator_dof / 2, numerator_dof / 2
    )


def t_two_sided(statistic: float, dof: float) -> float:
    """Return the two-sided p-value of ``statistic`` under Student's t-distribution."""
    return f_tail(statistic * statistic, 1, dof)


def normal_two_sided(statistic: float) -> float:
    """Return the two-sided p-value of ``statistic`` under the standard normal distribution."""
    return math.erfc(abs(statistic) / math.sqrt(2))


def t_critical(confidence: float, dof: float) -> float:
    """Return the Student's t critical value for a two-sided confidence interval."""
    low, high = 0.0, 1.0
    while t_two_sided(high, dof) > 1 - confidence:
        low, high = high, 2 * high
    while high - low > 1e-13 * high:
        mid = (low + high) / 2
        if t_two_sided(mid, dof) > 1 - confidence:
            low = mid
        else:
            high = mid
    return high
