"""Message headers as arrays of (name, content) pairs; the last duplicate takes precedence."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from claimlake.functions.expressions import last_item, build_struct


def get_header(name: str, headers: Column | str = "headers") -> Column:
    """Return the value of the last header with the given name, or null."""
    return last_item(headers, lambda entry: entry["name"] == name)["content"]


def build_headers(**values: Column | str) -> Column:
    """Build headers from columns and string literals, omitting null values."""
    entries = [
        build_struct(name=F.lit(n), content=F.lit(v).cast("string"))
        for n, v in values.items()
    ]
    headers = F.array(*entries).cast("array<struct<name:string,content:string>>")
    return F.filter(headers, lambda entry: entry["content"].isNotNull())


def append_headers(**values: Column | str) -> Column:
    """Append to the row's headers; new headers take precedence because they come last."""
    return F.concat(F.coalesce("headers", build_headers()), build_headers(**values))
