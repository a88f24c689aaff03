"""Column helpers shared by the jobs."""

from registrar.functions.columns import (decimal_number, is_exactly, iso_date, nfc,
                                         optional_filter_key, present, read_as, whole_number)

__all__ = ["decimal_number", "is_exactly", "iso_date", "nfc", "optional_filter_key", "present",
           "read_as", "whole_number"]
