"""File-system access that works the same on the driver and on executors.

Locations use Spark's format: an absolute path or ``scheme://authority/path``. They are
never percent-encoded, so ``50% off.json`` is a valid file name. In addition, :func:`volume`
exposes a folder as a separate file system.
"""

from __future__ import annotations

import hashlib
import posixpath
import re
import uuid
from urllib.parse import quote, unquote

from pyarrow import NativeFile, fs

_BLOCK_BYTES = 1024 * 1024
_URI_PATTERN = re.compile(
    r"(?P<scheme>[A-Za-z][\w+.-]*):(?://(?P<authority>[^/]*))?(?P<path>/.*)?", re.S
)
# Maps Hadoop URI schemes to their Arrow equivalents.
_ARROW_SCHEMES = {"s3a": "s3", "s3n": "s3"}

_filesystem_cache: dict[str, tuple[fs.FileSystem, str]] = {}


def has_scheme(location: str) -> bool:
    return _URI_PATTERN.fullmatch(location) is not None


def volume(folder: str) -> str:
    """Return the URI of a file system rooted at ``folder``, such as a mounted share.

    Files cannot be renamed into or out of it. Spark's readers access its files through ``folder``.
    """
    return f"volume://{quote(folder, safe='')}"


def resolve(location: str) -> tuple[fs.FileSystem, str]:
    """Return the file system for ``location`` and the path within it."""
    uri = _URI_PATTERN.fullmatch(location)
    if uri is None or uri["scheme"] == "file":
        return fs.LocalFileSystem(), uri["path"] if uri else location
    if uri["scheme"] == "volume":
        base_filesystem, folder = resolve(unquote(uri["authority"]))
        return fs.SubTreeFileSystem(folder, base_filesystem), (
            uri["path"] or ""
        ).lstrip("/")
    filesystem, root = _connect(uri["scheme"], uri["authority"] or "")
    return filesystem, root + (uri["path"] or "")


def _connect(scheme: str, authority: str) -> tuple[fs.FileSystem, str]:
    uri = f"{_ARROW_SCHEMES.get(scheme, scheme)}://{authority}/"
    if uri not in _filesystem_cache:
        _filesystem_cache[uri] = fs.FileSystem.from_uri(uri)
    filesystem, root = _filesystem_cache[uri]
    return filesystem, root.rstrip("/")


def make_folder(location: str) -> None:
    filesystem, path = resolve(location)
    filesystem.create_dir(path, recursive=True)


def list_folder(location: str) -> list[fs.FileInfo]:
    """List a folder non-recursively. Treat a missing folder as empty; raise on other errors."""
    filesystem, path = resolve(location)
    return filesystem.get_file_info(fs.FileSelector(path, allow_not_found=True))


def is_file(location: str) -> bool:
    filesystem, path = resolve(location)
    return filesystem.get_file_info(path).is_file


def escape_pattern(location: str) -> str:
    """Escape glob characters so that Spark treats the location as a literal path."""
    return re.sub(r"[*?\[\]{},\\]", r"\\\g<0>", location)


def open_file(location: str) -> NativeFile:
    filesystem, path = resolve(location)
    return filesystem.open_input_stream(path, compression=None)


def sha256(location: str) -> str:
    """Return a file's SHA-256 digest in lower-case hex, reading in chunks to bound memory use."""
    digest = hashlib.sha256()
    with open_file(location) as stream:
        while block := stream.read(_BLOCK_BYTES):
            digest.update(block)
    return digest.hexdigest()


def copy_file(source: str, target: str, temp_folder: str | None = None) -> None:
    """Copy a file atomically, even across file systems, so ``target`` is never partially written.

    Data is written to a temporary file in ``temp_folder``, which defaults to the target's folder.
    That file is renamed to ``target`` only after its checksum is verified against the source.
    """
    filesystem, path = resolve(target)
    temp_location = (
        f"{temp_folder or posixpath.dirname(target)}/.{uuid.uuid4().hex}.draft"
    )
    _, temp_path = resolve(temp_location)
    for folder in {posixpath.dirname(temp_path), posixpath.dirname(path)}:
        filesystem.create_dir(folder, recursive=True)
    with open_file(source) as input_stream, filesystem.open_output_stream(
        temp_path
    ) as output_stream:
        while block := input_stream.read(_BLOCK_BYTES):
            output_stream.write(block)
    if sha256(temp_location) != sha256(source):
        raise OSError(f"The copy {temp_location} differs from {source}")
    filesystem.move(temp_path, path)


def read_text(location: str) -> str:
    with open_file(location) as stream:
        return stream.read().decode()


def create_text(location: str, text: str) -> None:
    """Write a small text file atomically. Raise ``FileExistsError`` if it already exists."""
    filesystem, path = resolve(location)
    folder = posixpath.dirname(path)
    temp_path = f"{folder}/.{uuid.uuid4().hex}.draft"
    filesystem.create_dir(folder, recursive=True)
    with filesystem.open_output_stream(temp_path, compression=None) as stream:
        stream.write(text.encode())
    if filesystem.get_file_info(path).type != fs.FileType.NotFound:
        raise FileExistsError(location)
    filesystem.move(temp_path, path)
