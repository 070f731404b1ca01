"""Source code analysis jobs: search, indentation style and package usage."""

from millrace.jobs.code.comments import source_comments
from millrace.jobs.code.files import grep_import_lines, tabs_versus_spaces
from millrace.jobs.code.packages import packages_needing_help, popular_packages

__all__ = [
    "grep_import_lines",
    "packages_needing_help",
    "popular_packages",
    "source_comments",
    "tabs_versus_spaces",
]
