"""Label values used in stored tables and reports."""

# Trend labels: uptrend, downtrend and sideways.
UP = "上漲趨勢"
DOWN = "下跌趨勢"
FLAT = "盤整整理"
TRENDS = (UP, DOWN, FLAT)

# Signal labels. The digit identifies which of Granville's eight rules applies.
BREAKOUT_BUY = "Buy_Granville1"
FALSE_BREAK_BUY = "Buy_Granville2"
PULLBACK_BUY = "Buy_Granville3"
STRETCH_BUY = "Buy_Granville4"
BREAKOUT_SELL = "Sell_Granville5"
FALSE_BREAK_SELL = "Sell_Granville6"
PULLBACK_SELL = "Sell_Granville7"
STRETCH_SELL = "Sell_Granville8"

# The buy signals emitted by the detectors and stored in the signal table.
BUYS = (BREAKOUT_BUY, FALSE_BREAK_BUY)
