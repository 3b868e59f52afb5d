"""Audit trails for tables that arrive as full reloads of hand-edited worksheets."""
