"""Readers, cleaners and writers for the service's raw inputs."""
