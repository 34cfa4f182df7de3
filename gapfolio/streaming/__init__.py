"""Structured Streaming jobs that update tables incrementally as files arrive.

Every job stores its checkpoint next to its output, so a restart on the same folder resumes without
data loss or double counting. No job uses a watermark: works can arrive years late and must still be
counted, so the results do not depend on arrival order, batch boundaries or restarts.
"""
