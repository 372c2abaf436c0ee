"""Validate files for storage against extension and content type allowlists."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from claimlake.functions.expressions import column, first_match, translate
from claimlake.functions.text import null_if_empty, trim_whitespace
from claimlake.functions.urls import get_query_param

# Allowed extensions and their matching content types.
CONTENT_TYPES = {
    "pdf": ("application/pdf",),
    "xml": ("application/xml", "text/xml"),
    "txt": ("text/plain",),
    "jpg": ("image/jpeg",),
    "jpeg": ("image/jpeg",),
    "tif": ("image/tiff",),
    "tiff": ("image/tiff",),
    "png": ("image/png",),
    "gif": ("image/gif",),
    "bmp": ("image/bmp",),
    "webp": ("image/webp",),
    "mov": ("video/quicktime",),
    "mp4": ("video/mp4",),
}
ALLOWED_TYPES = tuple(
    sorted({mime for types in CONTENT_TYPES.values() for mime in types})
)
# Extensions accepted with any allowed content type.
UNTYPED_EXTENSIONS = ("csv", "json", "html", "htm", "xls", "xlsx", "doc", "docx", "esx")
# Query parameters that may contain the file name, in order of precedence.
FILE_NAME_PARAMETERS = ("filename", "file", "name")


def name_extension(name: Column | str) -> Column:
    """Return the extension after the last dot, preserving case, or null if there is none."""
    return F.when(
        column(name).contains("."), null_if_empty(F.substring_index(name, ".", -1))
    )


def extract_url_extension(url_parts: Column | str) -> Column:
    """Extract the lowercase extension from ``parse_url_parts`` output: path first, then query."""
    url_parts = column(url_parts)
    names = [
        url_parts["path"],
        *(get_query_param(url_parts["query"], param) for param in FILE_NAME_PARAMETERS),
    ]
    return F.lower(F.coalesce(*map(name_extension, names)))


def normalize_mime_type(content_type: Column | str) -> Column:
    """Lowercase a content type and strip its parameters; return null if it is missing or empty."""
    return F.lower(
        trim_whitespace(F.substring_index(null_if_empty(content_type), ";", 1))
    )


def accepted_types(extension: Column | str) -> Column:
    """Return the MIME types valid for an extension, or null if the extension is not allowed."""
    by_extension = CONTENT_TYPES | dict.fromkeys(UNTYPED_EXTENSIONS, ALLOWED_TYPES)
    mime_arrays = {
        ext: F.split(F.lit(" ".join(types)), " ") for ext, types in by_extension.items()
    }
    return translate(extension, mime_arrays)


def validate_file_type(extension: Column | str, mime: Column | str) -> Column:
    """Return ``ok`` if extension and MIME type are allowed and match, else the first violation."""
    extension, mime = column(extension), column(mime)
    return first_match(
        (extension.isNull(), "no_extension"),
        (~extension.isin(*CONTENT_TYPES, *UNTYPED_EXTENSIONS), "extension_not_allowed"),
        (mime.isNull() | F.array_contains(accepted_types(extension), mime), "ok"),
        (~mime.isin(*ALLOWED_TYPES), "type_not_allowed"),
        default="mismatch",
    )
