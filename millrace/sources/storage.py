"""Resolve storage URIs through Hadoop where the JVM is available, and through Arrow in Python workers."""

from __future__ import annotations

import re
from dataclasses import dataclass, field

from pyarrow import fs
from pyspark.sql import SparkSession

URI_PATTERN = re.compile(
    r"(?:(?P<scheme>[A-Za-z][\w+.-]*):(?://(?P<authority>[^/]*))?)?(?P<path>.*)",
    re.DOTALL,
)
FORWARDED_SETTINGS = r"^(fs\.(defaultFS|s3a\.|azure\.account\.key\.|viewfs\.)|dfs\.)"

# Maps Arrow S3 options to the equivalent Hadoop config keys, without the `fs.s3a.` prefix.
S3_OPTIONS = {
    "access_key": "access.key",
    "secret_key": "secret.key",
    "session_token": "session.token",
    "endpoint_override": "endpoint",
    "region": "endpoint.region",
}


def hadoop_path(spark: SparkSession, uri: str) -> tuple:
    """Return the Hadoop `FileSystem` and `Path` for `uri`, using the session's configuration."""
    path = spark._jvm.org.apache.hadoop.fs.Path(uri)
    return path.getFileSystem(spark._jsparkSession.sessionState().newHadoopConf()), path


@dataclass
class StorageConfig:
    """A serializable copy of a session's storage settings for use on executors."""

    settings: dict[str, str] = field(repr=False)
    _connections: dict[tuple[str, str], fs.FileSystem] = field(
        default_factory=dict, repr=False
    )

    @classmethod
    def of(cls, spark: SparkSession) -> StorageConfig:
        """Build a config from the Hadoop settings that Spark's own readers use in this session."""
        return cls(
            dict(
                spark._jsparkSession.sessionState()
                .newHadoopConf()
                .getValByRegex(FORWARDED_SETTINGS)
            )
        )

    def locate(self, uri: str) -> tuple[fs.FileSystem, str]:
        """Resolve `uri` to an Arrow filesystem and path. URIs without a scheme use the default filesystem."""
        parsed_uri = URI_PATTERN.fullmatch(uri)
        fs_uri = (
            parsed_uri
            if parsed_uri["scheme"]
            else URI_PATTERN.fullmatch(self.settings.get("fs.defaultFS", "file:///"))
        )
        connection_key = fs_uri["scheme"].lower(), fs_uri["authority"] or ""
        if connection_key not in self._connections:
            self._connections[connection_key] = self._connect(*connection_key)
        filesystem = self._connections[connection_key]
        bucket = (
            ""
            if filesystem.type_name in ("local", "hdfs")
            else connection_key[1].partition("@")[0]
        )
        return filesystem, bucket + parsed_uri["path"]

    def _connect(self, scheme: str, authority: str) -> fs.FileSystem:
        match scheme:
            case "file":
                return fs.LocalFileSystem()
            case "s3" | "s3a" | "s3n":
                options = {
                    option: self._s3_setting(authority, name)
                    for option, name in S3_OPTIONS.items()
                }
                return fs.S3FileSystem(
                    **{option: value for option, value in options.items() if value}
                )
            case "gs":
                return fs.GcsFileSystem()
            case "abfs" | "abfss" | "wasb" | "wasbs":
                host = authority.rpartition("@")[2]
                account_key = self.settings.get(f"fs.azure.account.key.{host}")
                return fs.AzureFileSystem(
                    host.partition(".")[0], account_key=account_key
                )
            case _:
                host = f"{scheme}://{authority}" if authority else "default"
                return fs.HadoopFileSystem(host, port=0, extra_conf=self.settings)

    def _s3_setting(self, bucket: str, name: str) -> str | None:
        return self.settings.get(f"fs.s3a.bucket.{bucket}.{name}") or self.settings.get(
            f"fs.s3a.{name}"
        )
