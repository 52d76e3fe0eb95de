"""Writers for report tables, JSON documents and text folders."""

from citypulse.sinks.writers import (
    write_json_document,
    write_json_lines,
    write_per_group,
    write_table,
    write_text,
)

__all__ = ["write_json_document", "write_json_lines", "write_per_group", "write_table", "write_text"]
