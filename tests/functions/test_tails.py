import math

import pytest

from tablecraft.functions import tails
from tests import brute_force


@pytest.mark.parametrize(
    ("freedom", "critical"),
    [
        (1, 12.7062047),
        (2, 4.3026527),
        (10, 2.2281389),
        (120, 1.9799304),
        (1e12, 1.9599640),
    ],
)
def test_t_critical_matches_published_values(freedom, critical):
    assert tails.t_critical(0.95, freedom) == pytest.approx(critical, abs=1e-7)


@pytest.mark.parametrize("freedom", [1, 2.5, 30, 5000])
@pytest.mark.parametrize("t", [0, 1e-9, -0.3, 1.7, 6])
def test_t_tail_matches_integrated_density(t, freedom):
    assert tails.t_two_sided(t, freedom) == pytest.approx(
        brute_force.t_p_value(t, freedom), abs=1e-10
    )


@pytest.mark.parametrize("freedom", [1, 4, 7, 300])
@pytest.mark.parametrize("statistic", [0.01, 3.84, 12, 320])
def test_chi_square_tail_matches_integrated_density(statistic, freedom):
    expected = brute_force.chi_square_p_value(statistic, freedom)
    assert tails.chi_square_tail(statistic, freedom) == pytest.approx(
        expected, abs=1e-10
    )


@pytest.mark.parametrize(
    ("f", "upper", "lower"), [(3.325835, 5, 10), (2.447064, 8, 20)]
)
def test_f_tail_is_five_percent_at_published_critical_values(f, upper, lower):
    assert tails.f_tail(f, upper, lower) == pytest.approx(0.05, abs=1e-7)


@pytest.mark.parametrize("freedom", [1e7, 1e8, 1.01e8, 1e13])
@pytest.mark.parametrize("t", [0.5, 1.75, 3])
def test_t_tail_converges_to_normal_for_large_dof(t, freedom):
    assert tails.t_two_sided(t, freedom) == pytest.approx(
        tails.normal_two_sided(t), abs=5e-7
    )


def test_tail_functions_terminate_on_extreme_and_nan_statistics():
    assert tails.t_two_sided(1e200, 5) == tails.chi_square_tail(1e300, 3) == 0
    assert math.isnan(tails.t_two_sided(math.nan, 5))
    assert math.isnan(tails.chi_square_tail(math.nan, 5))


@pytest.mark.parametrize("freedom", [1e6, 9e7, 2e8, 1e10, 1e15])
@pytest.mark.parametrize("t", [0.5, 1.75, 3])
def test_t_tail_preserves_first_order_correction_for_large_dof(t, freedom):
    correction = (
        (t**3 + t) / (2 * freedom) * math.exp(-t * t / 2) / math.sqrt(2 * math.pi)
    )
    expected = tails.normal_two_sided(t) + correction
    assert tails.t_two_sided(t, freedom) == pytest.approx(expected, abs=1e-12)
