"""Write each month's brief as a one-page Markdown document."""

from collections import defaultdict
from collections.abc import Mapping, Sequence
from datetime import UTC, datetime
from urllib.parse import quote

from pyspark.sql import DataFrame

from fieldtally.operators.brief import build_brief_lines
from fieldtally.operators.mart import summarize_nationally
from fieldtally.runtime import checkpoint
from fieldtally.sources.storage import Storage
from fieldtally.sources.warehouse import (
    MART,
    OTHER_PERIOD,
    REGISTRY,
    TALLIES,
    Warehouse,
)

# Header text for each section, in document order.
SECTION_HEADERS = {
    "intake": "## Intake and data volume",
    "quality": "## Data quality",
    "late_teams": "## Late reporting\n\n"
    "Note: these teams sent rows with a missing or short submission date, and may have reported late.",
    "results": "## National results\n\nThe indicators furthest toward their targets:",
}
FOOTER = "The month's exceptions report lists each faulty row for follow-up."


def publish_briefs(
    warehouse: Warehouse, months: Sequence[str], output_dir: str, run_time: datetime
) -> DataFrame:
    """Write the briefs for the given months from the warehouse tables, and return their lines."""
    return write_briefs(
        build_brief_lines_from_warehouse(warehouse, months), output_dir, run_time
    )


def build_brief_lines_from_warehouse(
    warehouse: Warehouse, months: Sequence[str]
) -> DataFrame:
    """Build brief lines from the tallies and the given months of the mart, without scanning submission rows."""
    mart = warehouse.read(MART, [*months, OTHER_PERIOD])
    return build_brief_lines(
        months,
        warehouse.read(TALLIES),
        summarize_nationally(mart, warehouse.read(REGISTRY)),
    )


def write_briefs(lines: DataFrame, output_dir: str, run_time: datetime) -> DataFrame:
    """Overwrite `monthly_brief_<month>.md` for each month in the `build_brief_lines` output, and return the lines."""
    lines = checkpoint(lines)
    sections_by_month = defaultdict(lambda: defaultdict(list))
    # Safe to collect: a brief has at most 13 lines, regardless of data volume.
    for row in sorted(lines.collect(), key=lambda row: row.line_no):
        sections_by_month[row.report_month][row.section].append(row.line)
    storage = Storage(lines.sparkSession, output_dir)
    for month, sections in sections_by_month.items():
        storage.write_text(
            f"{output_dir}/monthly_brief_{quote(month, safe='')}.md",
            _render_brief(month, sections, run_time),
        )
    return lines


def _render_brief(
    month: str, sections: Mapping[str, list[str]], run_time: datetime
) -> str:
    blocks = [
        f"# Monthly monitoring brief — {month}",
        f"Generated {run_time.astimezone(UTC):%Y-%m-%d %H:%M} UTC",
    ]
    for section, header in SECTION_HEADERS.items():
        if section in sections:
            blocks += [header, *sections[section]]
    return "\n\n".join([*blocks, "---", FOOTER]) + "\n"
