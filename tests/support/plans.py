"""Helpers for inspecting query plans."""

import io
from contextlib import redirect_stdout


def get_physical_plan(df):
    with redirect_stdout(io.StringIO()) as output:
        df.explain("formatted")
    return output.getvalue()
