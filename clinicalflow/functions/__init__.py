"""Column expressions shared by the operators."""

from clinicalflow.functions.text import (batch_label, clean_text, flatten_for_csv,
                                         half_up_pct)

__all__ = ["batch_label", "clean_text", "flatten_for_csv", "half_up_pct"]
