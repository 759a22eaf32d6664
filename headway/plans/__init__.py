"""Jobs: one function per result, each taking a session and a data-set folder."""
