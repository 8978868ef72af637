"""The balance-free verdict of one purchase in plain Python, for tests that walk through purchases one by one.

It mirrors ``zip_verdict`` exactly: white space is the JVM's \\s set, digits are ASCII,
and a number that does not fit a signed 64-bit integer is not a number.
"""

from __future__ import annotations

import re

from swipeguard.functions.rules import DEFAULT_ZIP_GAP_THRESHOLD
from swipeguard.schemas import BAD_ZIPCODE, REMOTE_LOCAL, WRONG_BILLING

_JVM_SPACE = " \t\n\x0b\f\r"
_TRIMMED_DIGITS = re.compile(r"^[ \t\n\x0b\f\r]*[0-9]+[ \t\n\x0b\f\r]*$")
_LONG_MAX = (1 << 63) - 1


def zip_number_value(text):
    if text is None or not _TRIMMED_DIGITS.match(text):
        return None
    number = int(text.strip(_JVM_SPACE))
    return number if number <= _LONG_MAX else None


def zip_verdict_value(is_local, home_zip, local_zip, billing_zip, is_traveling,
                      threshold: int = DEFAULT_ZIP_GAP_THRESHOLD):
    local = is_local == "YES"
    if local:
        home, store = zip_number_value(home_zip), zip_number_value(local_zip)
        if home is None or store is None:
            return BAD_ZIPCODE
        if abs(home - store) > threshold and is_traveling == "NO":
            return REMOTE_LOCAL
        return None
    if billing_zip != home_zip:
        return WRONG_BILLING
    return None
