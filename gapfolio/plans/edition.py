"""Default reporting periods, home unit and settings for the named queries."""

from datetime import date

from gapfolio.settings import Settings

REPORT_YEAR = 2025
RECENT_YEARS = (REPORT_YEAR - 3, REPORT_YEAR)
TREND_YEARS = (REPORT_YEAR - 7, REPORT_YEAR)
HELD_OUT_FROM = REPORT_YEAR - 1
HOME_UNIT = "https://orgs.example/05a17c3e9"

EDITION_SETTINGS = Settings(as_of=date(REPORT_YEAR, 6, 30))
