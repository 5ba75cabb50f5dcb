"""SQL fragments for arithmetic with twice the precision of a double.

A wide number ``x`` is a pair of double columns: ``x`` and the small correction ``x_low``
(Dekker, "A floating-point technique for extending the available precision", 1971). Unlike
BIGINT and DECIMAL it holds a product of five document counts without overflow, and it stays in
generated code. Each function takes column names and returns items for ``selectExpr``.
"""

_SPLITTER = 2**27 + 1


def _veltkamp_split(x: str) -> tuple[str, str]:
    high = f"({_SPLITTER}D * {x} - ({_SPLITTER}D * {x} - {x}))"
    return high, f"({x} - {high})"


def _product_error(x: str, y: str) -> str:
    (x1, x2), (y1, y2) = _veltkamp_split(x), _veltkamp_split(y)
    return f"({x1} * {y1} - {x} * {y} + {x1} * {y2} + {x2} * {y1} + {x2} * {y2})"


def _sum_error(x: str, y: str) -> str:
    y_taken = f"({x} + {y} - {x})"
    return f"({x} - ({x} + {y} - {y_taken}) + ({y} - {y_taken}))"


def exact_product(name: str, x: str, y: str) -> list[str]:
    """The wide product of two plain doubles."""
    return [f"{x} * {y} AS {name}", f"{_product_error(x, y)} AS {name}_low"]


def scale(name: str, x: str, factor: str) -> list[str]:
    """The wide product of a wide number and a plain double."""
    low = f"{_product_error(x, factor)} + {x}_low * {factor}"
    return [f"{x} * {factor} AS {name}", f"{low} AS {name}_low"]


def multiply(name: str, x: str, y: str) -> list[str]:
    """The wide product of two wide numbers."""
    low = f"{_product_error(x, y)} + ({x} * {y}_low + {x}_low * {y})"
    return [f"{x} * {y} AS {name}", f"{low} AS {name}_low"]


def subtract(name: str, x: str, y: str) -> list[str]:
    """The wide difference of two wide numbers; for whole numbers it is exact."""
    high = f"({x} - {y})"
    low = f"({_sum_error(x, f'(-{y})')} + ({x}_low - {y}_low))"
    return [f"{high} + {low} AS {name}", f"{_sum_error(high, low)} AS {name}_low"]


def divide(name: str, x: str, y: str) -> str:
    """The plain double nearest to the quotient of two wide numbers."""
    guess = f"({x} / {y})"
    remainder = f"{x} - {guess} * {y} - {_product_error(guess, y)} + {x}_low - {guess} * {y}_low"
    return f"{guess} + ({remainder}) / {y} AS {name}"
