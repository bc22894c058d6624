"""Load sync config from a YAML or JSON file with ``drive``, ``s3``, ``behavior`` and ``google_auth`` sections."""

from __future__ import annotations

import json
from collections.abc import Mapping
from dataclasses import dataclass
from pathlib import Path

from treeferry.options import InvalidOptions, SyncOptions
from treeferry.sources.drive import READ_ONLY_SCOPE

# Maps each sync option to its (section, key) in the config file.
SETTING_PATHS = {
    "folder_id": ("drive", "folder_id"),
    "include_globs": ("drive", "include_glob_patterns"),
    "exclude_globs": ("drive", "exclude_glob_patterns"),
    "is_recursive": ("drive", "recursive"),
    "preserve_path": ("drive", "preserve_path"),
    "page_size": ("drive", "page_size"),
    "bucket": ("s3", "bucket"),
    "prefix": ("s3", "prefix"),
    "keep_existing": ("s3", "keep_existing"),
    "sse_mode": ("s3", "server_side_encryption"),
    "kms_key_id": ("s3", "server_side_encryption_kms_key_id"),
    "concurrency": ("behavior", "concurrency"),
    "chunk_size_bytes": ("behavior", "chunk_size_bytes"),
    "part_size_bytes": ("behavior", "part_size_bytes"),
    "max_files": ("behavior", "max_files"),
    "dry_run": ("behavior", "dry_run"),
    "stop_on_error": ("behavior", "stop_on_error"),
    "skip_if_unchanged": ("behavior", "skip_if_unchanged"),
    "metadata_prefix": ("behavior", "s3_metadata_prefix"),
}

# Maps each Drive auth mode to the config key for its credentials file.
CREDENTIAL_FILE_KEYS = {
    "service_account": "service_account_file",
    "oauth": "oauth_token_file",
}
DEFAULT_CREDENTIALS_MODE = "application_default"


@dataclass(frozen=True)
class Config:
    """Parsed sync configuration.

    ``state_document`` is the path to an initial JSON state. ``credentials_file`` must exist on every executor.
    """

    options: SyncOptions
    state_document: str | None
    sign_in_mode: str
    credentials_file: str | None
    scopes: tuple[str, ...]
    log_level: str

    def require_credentials(self) -> None:
        """Raise ``InvalidOptions`` if the auth mode requires a credentials file and none is configured.

        This prevents falling back to the executors' default credentials when reading Drive.
        """
        if not self.credentials_file and self.sign_in_mode in CREDENTIAL_FILE_KEYS:
            raise InvalidOptions(
                [f"google_auth.{CREDENTIAL_FILE_KEYS[self.sign_in_mode]}"]
            )


def parse_config(raw_config: Mapping[str, Mapping | None]) -> Config:
    """Parse a config mapping, using defaults for missing or null settings and ignoring unknown keys."""

    def get_setting(section: str, key: str):
        return (raw_config.get(section) or {}).get(key)

    mode = get_setting("google_auth", "mode") or "service_account"
    if mode not in (*CREDENTIAL_FILE_KEYS, DEFAULT_CREDENTIALS_MODE):
        raise InvalidOptions(["google_auth.mode"])
    return Config(
        options=SyncOptions.from_mapping(
            {option: get_setting(*path) for option, path in SETTING_PATHS.items()}
        ),
        state_document=get_setting("behavior", "state_store_path"),
        sign_in_mode=mode,
        credentials_file=(
            get_setting("google_auth", CREDENTIAL_FILE_KEYS[mode])
            if mode in CREDENTIAL_FILE_KEYS
            else None
        ),
        scopes=tuple(get_setting("google_auth", "scopes") or [READ_ONLY_SCOPE]),
        log_level=(get_setting("behavior", "log_level") or "INFO").upper(),
    )


def load_config(path: str) -> Config:
    """Load config from a ``.json`` file, or from a YAML file if PyYAML is installed."""
    text = Path(path).read_text(encoding="utf-8")
    if path.endswith(".json"):
        return parse_config(json.loads(text))
    try:
        import yaml
    except ImportError as error:
        raise RuntimeError(
            "reading a YAML file needs PyYAML; install it or use JSON"
        ) from error
    return parse_config(yaml.safe_load(text) or {})
