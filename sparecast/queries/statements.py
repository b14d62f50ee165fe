"""Independent DuckDB SQL implementations of the queries, used as references in tests."""

from pathlib import Path
from string import Template

SQL_DIR = Path(__file__).parent / "sql"


def load_statement(name: str, sql_dir: Path = SQL_DIR) -> str:
    """Load `<name>.sql`, replacing each `$placeholder` with the library's statement of that name as a subquery."""
    [path] = sql_dir.rglob(f"{name}.sql")
    template = Template(path.read_text(encoding="utf-8"))
    return template.substitute(
        {ref: f"(\n{load_statement(ref)})" for ref in template.get_identifiers()}
    )
