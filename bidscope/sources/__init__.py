"""Readers: raw log text, typed log tables and the side inputs."""
