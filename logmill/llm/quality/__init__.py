"""Document quality scoring with a ``classifier`` trained on text ``statistics``."""
