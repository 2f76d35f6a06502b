"""Registration stream jobs and the topic publisher."""
