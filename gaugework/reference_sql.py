"""Reference SQL for the queries, in DuckDB's dialect, used to test the Spark jobs.

Each ``.sql`` file beside an operator module states one query's result over the
stored tables registered as views under their own names.  A first line
``-- needs: a, b`` names other reference queries it reads; they are added in front
as common table expressions.
"""

from __future__ import annotations

from pathlib import Path

_ROOT = Path(__file__).parent


def _files() -> dict[str, Path]:
    return {p.stem: p for p in sorted(_ROOT.rglob("*.sql"))}


def _needs(text: str) -> list[str]:
    first = text.lstrip().splitlines()[0] if text.strip() else ""
    if first.startswith("-- needs:"):
        return [n.strip() for n in first[len("-- needs:"):].split(",") if n.strip()]
    return []


def _body(text: str) -> str:
    lines = [ln for ln in text.splitlines() if not ln.startswith("-- needs:")]
    return "\n".join(lines).strip().rstrip(";")


def query(name: str) -> str:
    """The reference SQL of ``name`` as one self-contained statement."""
    files = _files()
    order: list[str] = []

    def visit(n: str) -> None:
        for dep in _needs(files[n].read_text()):
            if dep not in order:
                visit(dep)
                order.append(dep)

    visit(name)
    body = _body(files[name].read_text())
    if not order:
        return body
    ctes = ",\n".join(f"{n} AS (\n{_body(files[n].read_text())}\n)" for n in order)
    if body[:5].upper() == "WITH ":
        return f"WITH {ctes},\n{body[5:]}"
    return f"WITH {ctes}\n{body}"


def all_queries() -> dict[str, str]:
    return {name: query(name) for name in _files() if not name.startswith("_")}
