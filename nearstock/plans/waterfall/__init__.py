"""Weekly loss waterfall: root-cause attribution for units shipped from outside the customer's region.

``analysis.LossAnalysis`` orchestrates the stages; each stage can also be used on its own.
"""
