"""Reading the report's inputs."""
