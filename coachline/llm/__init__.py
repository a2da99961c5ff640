"""Text corpus preparation for language-model training: extract, filter, deduplicate, mix and pack."""

from coachline.execution import register_module_by_value

register_module_by_value(__name__)
