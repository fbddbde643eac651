"""Column expressions built from Spark's own functions (JVM-side, codegen'd)."""

from strata.functions.dates import (as_of_date, as_of_literal, month_start, parse_yyyymmdd,
                                    whole_years_between)
from strata.functions.money import pct, repaired_price, repaired_quantity, repaired_sales
from strata.functions.text import (char_length, decode_gender, decode_marital_status,
                                   describe_product_line, erp_customer_key, is_blank, is_padded,
                                   map_values, match_key, normalized_key, standardize_flag,
                                   standardize_gender, strip_line_breaks, trim_spaces)

__all__ = [
    "as_of_date", "as_of_literal", "month_start", "parse_yyyymmdd", "whole_years_between",
    "pct", "repaired_price", "repaired_quantity", "repaired_sales",
    "char_length", "decode_gender", "decode_marital_status", "describe_product_line",
    "erp_customer_key", "is_blank", "is_padded", "map_values", "match_key", "normalized_key",
    "standardize_flag", "standardize_gender", "strip_line_breaks", "trim_spaces",
]
