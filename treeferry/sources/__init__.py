"""File sources backed by tables, a directory tree or a remote folder service."""
