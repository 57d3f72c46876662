"""Line-by-line parsing of plain-text journals into postings."""
