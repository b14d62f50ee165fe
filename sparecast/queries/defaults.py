"""Default dates for queries. The library never reads the system clock."""

from datetime import date

from sparecast.settings import DEFAULT_SETTINGS

HISTORY_START = DEFAULT_SETTINGS.history_start
RUN_DATE = date(2023, 8, 15)
CLAMP_ANCHOR = date(2023, 8, 15)
FEATURES_SINCE = date(2017, 7, 1)
FEATURES_TEST_FROM = date(2023, 2, 1)
PANEL_TEST_FROM = date(2014, 7, 16)
