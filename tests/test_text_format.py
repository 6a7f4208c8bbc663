"""Report doubles print as the JVM documents Double.toString, with shortest digits."""

from __future__ import annotations

import math

from hypothesis import given, strategies as st

from shopflow.functions.text_format import java_double_text


def test_known_values():
    assert java_double_text(5.0) == "5.0"
    assert java_double_text(1e7) == "1.0E7"
    assert java_double_text(9999999.0) == "9999999.0"
    assert java_double_text(0.001) == "0.001"
    assert java_double_text(0.0001) == "1.0E-4"
    assert java_double_text(123456789.0) == "1.23456789E8"
    assert java_double_text(0.1 + 0.2) == "0.30000000000000004"
    assert java_double_text(-0.0) == "-0.0"
    assert java_double_text(float("nan")) == "NaN"
    assert java_double_text(8.41e21) == "8.41E21"
    assert java_double_text(-2.5e-7) == "-2.5E-7"
    assert java_double_text(100.0) == "100.0"


@given(st.floats(allow_nan=False, allow_infinity=False))
def test_round_trip_and_layout(x):
    text = java_double_text(x)
    assert float(text) == x
    mantissa = text.split("E")[0]
    assert "." in mantissa and not mantissa.endswith(".")
    if x != 0 and (abs(x) >= 1e7 or abs(x) < 1e-3):
        assert "E" in text
    else:
        assert "E" not in text
    assert len(mantissa.replace("-", "").replace(".", "").lstrip("0")) <= 17 or math.isclose(x, 0)
