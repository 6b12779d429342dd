"""Text normalisation for spelling-insensitive comparisons.

Spark has no Unicode canonical-composition function, so NFC runs in a small
vectorised pandas UDF; trimming and lower-casing stay in the JVM.
"""

import sys
import unicodedata

import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Python tasks receive this module's functions by value, so executors do not
# need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


@F.pandas_udf(T.StringType())
def nfc(s: pd.Series) -> pd.Series:
    """Unicode canonical composition (NFC) of each string; null stays null."""
    return s.map(lambda v: unicodedata.normalize("NFC", v) if isinstance(v, str) else None)


# White space removed at both ends: Unicode spaces, tabs and line breaks.
_OUTER_SPACE = r"^[\s\p{Z}]+|[\s\p{Z}]+$"


def normal_form(c) -> Column:
    """NFC, outer white space removed, Unicode lower case."""
    x = F.col(c) if isinstance(c, str) else c
    return F.lower(F.regexp_replace(nfc(x), _OUTER_SPACE, ""))
